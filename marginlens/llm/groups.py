"""Groups of neighbouring rows in a sorted stream of Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that end with a group, and the positions that bound their groups of equal `key` (bigint, sorted)."""
    rest = None
    for batch in batches:
        if len(batch):
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]) if rest is not None else table
            keys = table[key].to_numpy()
            last = int(np.searchsorted(keys, keys[-1]))
            if last:
                yield table.slice(0, last), _bounds(keys[:last])
            rest = table.slice(last)
    if rest is not None:
        yield rest, _bounds(rest[key].to_numpy())


def _bounds(keys: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]))
