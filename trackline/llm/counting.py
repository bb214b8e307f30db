"""Adding up counts within a task before they are sent to others."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Rows held back at most, with everything they carry.
COMBINED_ROWS = 1 << 19


def combined(parts: Iterable[tuple[np.ndarray, np.ndarray, pa.Table]], rows_held: int = COMBINED_ROWS) -> Iterator[pa.RecordBatch]:
    """Add up the uses of equal hashes over many texts, and pass on the other columns with a column ``uses``.

    Each part is (hashes, uses, table of further columns, which depend on the hash alone).
    """
    waiting, rows = [], 0
    for part in parts:
        waiting.append(part)
        rows += len(part[0])
        if rows >= rows_held:
            waiting = [_added_up(waiting)]
            rows = len(waiting[0][0])
            if rows >= rows_held // 2:
                yield from _with_uses(*waiting.pop())
                rows = 0
    if rows:
        yield from _with_uses(*_added_up(waiting))


def _added_up(parts: list[tuple]) -> tuple[np.ndarray, np.ndarray, pa.Table]:
    hashes, uses = (np.concatenate([p[k] for p in parts]) for k in (0, 1))
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    return ordered[starts], np.add.reduceat(uses[order], starts), pa.concat_tables([p[2] for p in parts]).take(order[starts])


def _with_uses(_, uses: np.ndarray, table: pa.Table) -> Iterator[pa.RecordBatch]:
    yield from table.append_column("uses", pa.array(uses)).combine_chunks().to_batches(max_chunksize=1 << 16)
