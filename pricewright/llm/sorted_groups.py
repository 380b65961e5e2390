"""Groups of equal keys in sorted rows that arrive in batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def shared_keys(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Rows whose key two or more documents hold, each with the first row of its group.

    Rows are (key, doc_id, ...) sorted by key, then doc_id; the output repeats
    the columns after the key for the group's first row. A group may span
    batches: only its first row and the last row seen are held back, so a group
    of any size passes through bounded memory.
    """
    held = first = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = [column.to_numpy() for column in batch.columns]
        if held is not None:
            rows = [np.concatenate([h, c]) for h, c in zip(held, rows)]
        key = rows[0]
        new = np.ones(len(key), bool)
        new[1:] = key[1:] != key[:-1]
        start = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
        firsts = [column[start] for column in rows[1:]]
        if first is not None:  # the first group began in an earlier batch
            for column, value in zip(firsts, first):
                column[start == 0] = value
        shared = np.zeros(len(new), bool)
        shared[1:] |= ~new[1:]
        shared[:-1] |= ~new[1:]
        shared[0] |= firsts[0][0] != rows[1][0]
        held, first = [column[-1:] for column in rows], [column[-1] for column in firsts]
        shared[-1] = False  # decided with the next batch
        yield pa.RecordBatch.from_arrays([pa.array(column[shared]) for column in [*rows, *firsts]], names=names)
    if held is not None and first[0] != held[1][0]:
        last = [pa.array(column) for column in held] + [pa.array(np.array([value], column.dtype)) for value, column in zip(first, held[1:])]
        yield pa.RecordBatch.from_arrays(last, names=names)
