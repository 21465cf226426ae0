"""Helpers for comparing blocks of rows inside Arrow batches: whole groups of sorted rows, and ties instead of pairs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Regroup batches sorted by their first ``keys`` columns so that no group is divided."""
    held: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        changed = group_starts(held, keys)
        if len(changed) > 1:
            yield held.slice(0, changed[-1])
            held = held.slice(changed[-1])
    if held is not None and len(held):
        yield held


def group_starts(table: pa.Table, keys: int) -> np.ndarray:
    """The first row of each group."""
    new = np.zeros(len(table), dtype=bool)
    new[:1] = True
    for k in range(keys):
        values = table.column(k).to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def smallest_reached(ids: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The smallest id that each row reaches over the links between rows ``x`` and ``y``, given in both directions."""
    label = np.arange(len(ids))
    while True:
        low = label.copy()
        np.minimum.at(low, x, label[y])
        low = low[low]
        if (low == label).all():
            break
        label = low
    root = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(root, label, ids)
    return root[label]
