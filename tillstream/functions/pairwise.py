"""Per-task reduce-by-key with a user-supplied binary function.

This module runs on executors and therefore imports nothing from the package.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

Combine = Callable[[pa.Table, pa.Table], Mapping[str, object]]


def fold_batches(
    batches: Iterable[pa.RecordBatch],
    keys: Sequence[str],
    combine: Combine,
    room: int = 10_000,
) -> Iterator[pa.RecordBatch]:
    """Reduce rows by key, buffering at most ``room`` partial results between batches.

    The most recent key always stays buffered, so input sorted by key yields one row per key.
    """
    buffered = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        buffered = _reduce_by_key(
            rows if buffered is None else pa.concat_tables([buffered, rows]),
            keys,
            combine,
        )
        if len(buffered) > room:
            yield from buffered[:-1].to_batches()
            buffered = buffered[-1:]
    if buffered is not None:
        yield from buffered.to_batches()


def _reduce_by_key(rows: pa.Table, keys: Sequence[str], combine: Combine) -> pa.Table:
    """Return one row per key, in first-seen order. Each ``combine`` call halves every group."""
    group_ids = _assign_group_ids(rows, keys)
    while True:
        order = np.argsort(group_ids, kind="stable")
        rows = rows.take(order)
        group_ids = group_ids[order]
        position_in_group = np.arange(len(group_ids)) - np.searchsorted(
            group_ids, group_ids
        )
        right_idx = np.flatnonzero(position_in_group % 2)
        if not len(right_idx):
            return rows
        left, right = rows.take(right_idx - 1), rows.take(right_idx)
        merged = {key: left[key] for key in keys} | dict(combine(left, right))
        unpaired_idx = np.delete(
            np.arange(len(group_ids)), np.append(right_idx - 1, right_idx)
        )
        rows = pa.concat_tables(
            [pa.table(merged, schema=rows.schema), rows.take(unpaired_idx)]
        )
        group_ids = np.append(group_ids[right_idx], group_ids[unpaired_idx])


def _assign_group_ids(rows: pa.Table, keys: Sequence[str]) -> np.ndarray:
    group_ids = np.zeros(len(rows), np.int64)
    for key in keys:
        codes = (
            rows[key].combine_chunks().dictionary_encode(null_encoding="encode").indices
        )
        group_ids, _ = pd.factorize(group_ids * len(rows) + codes.to_numpy())
    return group_ids
