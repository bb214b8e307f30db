"""64-bit hashes of the words of many texts at once, computed on their UTF-8 bytes.

A word is a run of bytes outside a separator set; letters A-Z hash as a-z. Non-ASCII bytes
always belong to words. Each word hashes to the sum of a random key per byte value times a
random odd key per position, so equal words have equal hashes in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
SLICE_BYTES = 1 << 21


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of unsigned 64-bit integers (the splitmix64 finaliser)."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def keys(n: int, seed: int) -> np.ndarray:
    """``n`` reproducible odd 64-bit keys."""
    with np.errstate(over="ignore"):
        start = np.uint64(seed) * np.uint64(0x9E3779B97F4A7C15)
        return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95) + start) | np.uint64(1)


_BYTE_KEYS = keys(256, 11)
_BYTE_KEYS[ord("A") : ord("Z") + 1] = _BYTE_KEYS[ord("a") : ord("z") + 1]


def hash_words(data: np.ndarray, offsets: np.ndarray, separators: bytes = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in ``data`` and, per text, the index of its first word.

    Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``; the second result has one more entry
    than there are texts.
    """
    hashes, bounds = hash_words_and_stems(data, offsets, separators, ())
    return hashes[0], bounds


def hash_words_and_stems(
    data: np.ndarray, offsets: np.ndarray, separators: bytes, stems: tuple[int, ...]
) -> tuple[list[np.ndarray], np.ndarray]:
    """As ``hash_words``, followed by hashes of each word's first bytes, for each number in ``stems``.

    A stem's hash differs from that of the same bytes as a word; words no longer than the stem have 0.
    """
    n = len(data)
    if n == 0:
        return [np.empty(0, np.uint64)] * (1 + len(stems)), np.zeros(len(offsets), np.int64)
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    word = inside[data]
    start = word.copy()
    start[1:] &= ~word[:-1]
    edges = offsets[:-1][offsets[:-1] < n]
    start[edges] = word[edges]
    starts = np.flatnonzero(start)
    bounds = np.searchsorted(starts, offsets)
    if len(starts) == 0:
        return [np.empty(0, np.uint64)] * (1 + len(stems)), bounds
    first = starts[0]
    spans = np.diff(np.append(starts, n))
    place = np.arange(first, n) - np.repeat(starts, spans)
    with np.errstate(over="ignore"):
        values = _BYTE_KEYS[data[first:]] * keys(int(spans.max()), 23)[place]
        values[~word[first:]] = 0
        hashes = [mix(np.add.reduceat(values, starts - first))]
        for size in stems:
            longer = np.append(word, np.zeros(size, bool))
            longer = np.logical_and.reduce([longer[starts + k] for k in range(1, size + 1)])
            longer &= np.searchsorted(offsets, starts, side="right") == np.searchsorted(offsets, starts + size, side="right")
            stem = np.zeros(len(starts), np.uint64)
            at = starts[longer] - first
            stem[longer] = mix(sum(values[at + k] for k in range(size)) + np.uint64(size))
            hashes.append(stem)
        return hashes, bounds


def window_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within one text, and the bounds per text.

    A text with fewer words, but at least one, has one window: its whole word sequence.
    """
    counts = np.diff(bounds)
    n_windows = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(n_windows)])
    total = int(out_bounds[-1])
    if total == 0:
        return np.empty(0, np.uint64), out_bounds
    owner = np.repeat(np.arange(len(counts)), n_windows)
    at = np.arange(total) - out_bounds[owner] + bounds[owner]
    places = keys(size, 37)
    padded = np.append(words, np.zeros(size, np.uint64))
    with np.errstate(over="ignore"):
        result = np.zeros(total, np.uint64)
        short = counts[owner] < size
        for k in range(size):
            part = padded[at + k] * places[k]
            part[short & (k >= counts[owner])] = 0
            result += part
        return mix(result + np.minimum(counts[owner], size).astype(np.uint64)), out_bounds


def text_slices(texts: pa.Array | pa.ChunkedArray, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``slice_bytes``: first row, bytes, offsets.

    One longer text forms a run of its own, so memory is bounded by the longest text.
    """
    chunks = texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]
    base = 0
    for chunk in chunks:
        chunk = chunk.cast(pa.large_string()).fill_null("")
        if len(chunk) == 0:
            continue
        _, raw_offsets, raw = chunk.buffers()
        offsets = np.frombuffer(raw_offsets, np.int64)[chunk.offset : chunk.offset + len(chunk) + 1]
        data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.empty(0, np.uint8)
        at = 0
        while at < len(chunk):
            end = int(np.searchsorted(offsets, offsets[at] + slice_bytes, side="right")) - 1
            end = min(max(end, at + 1), len(chunk))
            yield base + at, data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at]
            at = end
        base += len(chunk)
