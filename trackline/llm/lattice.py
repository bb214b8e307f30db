"""Hashing directions of vectors to points of the E8 lattice."""

from __future__ import annotations

import itertools

import numpy as np

from trackline.llm.word_hashes import keys, mix


def _minimal_vectors() -> np.ndarray:
    """The 240 lattice points nearest to the origin, as offsets to neighbouring cells."""
    whole = []
    for i, j in itertools.combinations(range(8), 2):
        for a, b in itertools.product((-1, 1), repeat=2):
            point = np.zeros(8)
            point[i], point[j] = a, b
            whole.append(point)
    halves = [np.array(s) / 2 for s in itertools.product((-1, 1), repeat=8) if s.count(-1) % 2 == 0]
    return np.array(whole + halves)


NEIGHBOURS = _minimal_vectors()


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """Nearest points with whole coordinates of even sum."""
    near = np.rint(x)
    rest = x - near
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    worst = np.abs(rest[odd]).argmax(axis=1)
    near[odd, worst] += np.where(rest[odd, worst] >= 0, 1, -1)
    return near


def nearest_points(x: np.ndarray) -> np.ndarray:
    """The E8 lattice point nearest to each row of eight coordinates."""
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(closer[:, None], whole, half)


def lattice_cells(units: np.ndarray, tables: int, probes: int, scale: float, salt: np.ndarray) -> np.ndarray:
    """Cell numbers of unit vectors, shaped (vector, table, 1 + probes); the first is its own cell.

    Each table projects the vectors on eight random directions, multiplies by ``scale`` and
    takes the nearest lattice point; the probes are the neighbouring points nearest to the
    projection. Vectors with different ``salt`` never share a cell.
    """
    n, dim = units.shape
    directions = np.random.default_rng(dim).standard_normal((dim, 8 * tables)) * scale
    # A fixed summation order gives a vector the same cells in every batch.
    projected = np.einsum("nd,dk->nk", units, directions).reshape(n * tables, 8)
    own = nearest_points(projected)
    toward = (projected - own) @ NEIGHBOURS.T
    best = np.argpartition(-toward, probes, axis=1)[:, :probes]
    points = np.concatenate([own[:, None, :], own[:, None, :] + NEIGHBOURS[best]], axis=1)
    doubled = np.rint(2 * points).astype(np.int64).view(np.uint64)
    with np.errstate(over="ignore"):
        cell = mix((doubled * keys(8, 71)).sum(axis=2)).reshape(n, tables, 1 + probes)
        return mix(cell + keys(tables, 73)[None, :, None] + mix(salt)[:, None, None])
