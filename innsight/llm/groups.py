"""Reading sorted rows of a task group by group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def by_key(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[object, list[dict]]]:
    """The rows of each value of ``key``, where equal values follow each other."""
    value, rows = None, []
    for batch in batches:
        for row in batch.to_pylist():
            if rows and row[key] != value:
                yield value, rows
                rows = []
            value = row[key]
            rows.append(row)
    if rows:
        yield value, rows


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """The rows in batches that never part equal values of ``key``, a column of ascending integers."""
    rest = None
    for batch in batches:
        if batch.num_rows:
            batch = pa.concat_batches([rest, batch]) if rest else batch
            keys = batch[key].to_numpy()
            last = int(np.searchsorted(keys, keys[-1]))
            if last:
                yield batch.slice(0, last)
            rest = batch.slice(last)
    if rest:
        yield rest
