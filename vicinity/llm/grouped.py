"""Walking through sorted Arrow batches one key at a time, in bounded memory."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def sorted_runs(batches: Iterator[pa.RecordBatch], keys: int, most: int | None = None) -> Iterator[tuple[list[np.ndarray], int]]:
    """Yield the columns of each run of rows that are equal in the first ``keys`` columns.

    The rows must be sorted by those columns. A run that goes on in the next batch
    is put together. With ``most``, a longer run comes in blocks of that many rows;
    the number yielded with each block is its place in the run. Columns are
    primitive and free of nulls.
    """
    held: list[np.ndarray] | None = None
    block = 0

    def ends(columns: list[np.ndarray]) -> np.ndarray:
        change = np.zeros(len(columns[0]) - 1, bool)
        for c in columns[:keys]:
            change |= c[1:] != c[:-1]
        return np.flatnonzero(change) + 1

    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if held is not None:
            columns = [np.concatenate(pair) for pair in zip(held, columns, strict=True)]
        cuts = [0, *ends(columns).tolist()]
        for start, end in zip(cuts, [*cuts[1:], None], strict=True):
            run = [c[start:end] for c in columns]
            if start:
                block = 0
            while most and len(run[0]) > most:
                yield [c[:most] for c in run], block
                run, block = [c[most:] for c in run], block + 1
            if end is None:
                held = run
            else:
                yield run, block
    if held is not None:
        yield held, block
