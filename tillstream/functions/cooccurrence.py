"""Per-task partial aggregation of the item co-occurrence matrix.

This module runs on executors and therefore imports nothing from the package.
"""

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def count_together(
    batches: Iterable[pa.RecordBatch], leading: int, buffer_cells: int = 16_000_000
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of (first, second) pairs from baskets of sorted item codes.

    Only the first ``leading`` codes of a basket are used as ``first``, and only non-zero matrix
    cells are emitted. Memory is bounded by ``buffer_cells`` plus one batch.
    """
    codes = pa.array([], pa.string())
    packed_pairs, buffered_count = [], 0
    for batch in batches:
        baskets = batch.column(0)
        items = baskets.flatten().cast(pa.string())
        # Codes are listed in order of first appearance, so existing indices stay stable.
        codes = pc.unique(pa.concat_arrays([codes, items]))
        code_ids = pc.index_in(items, codes).to_numpy().astype(np.int64)
        lengths = baskets.value_lengths().to_numpy()
        basket_end = np.repeat(np.cumsum(lengths), lengths)
        basket_start = basket_end - np.repeat(lengths, lengths)
        positions = np.flatnonzero(np.arange(len(code_ids)) < basket_start + leading)
        for offset in itertools.count(1):
            positions = positions[positions + offset < basket_end[positions]]
            if not len(positions):
                break
            packed_pairs.append(
                code_ids[positions] << 32 | code_ids[positions + offset]
            )
            buffered_count += len(positions)
            if buffered_count >= buffer_cells:
                yield _count_cooccurrences(packed_pairs, codes)
                packed_pairs, buffered_count = [], 0
    if packed_pairs:
        yield _count_cooccurrences(packed_pairs, codes)


def _count_cooccurrences(
    packed_pairs: list[np.ndarray], codes: pa.Array
) -> pa.RecordBatch:
    cells, counts = np.unique(np.concatenate(packed_pairs), return_counts=True)
    columns = [
        codes.take(cells >> 32),
        codes.take(cells & 0xFFFFFFFF),
        pa.array(counts),
    ]
    return pa.record_batch(columns, names=["first", "second", "together"])
