"""Word shingling and exact Jaccard similarity checks between shingle sets."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, call_function, col, lit

from tillstream.llm.vectors import (
    HASH_MULTIPLIER,
    to_list_array,
    mix64,
    offsets,
    sorted_unique_per_list,
    concat_ranges,
    make_text_udf,
    hash_words,
)
from tillstream.operators.skew import salted_join


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes, and the set sizes.

    A text with fewer than ``width`` words has a single shingle. A text with no words has none.
    """
    word_hashes, word_counts = hash_words(texts)
    starts = offsets(word_counts + width)
    padded_hashes = np.zeros(starts[-1] + width, np.uint64)
    padded_hashes[concat_ranges(starts[:-1], word_counts)] = word_hashes
    rolling_hashes = np.zeros(starts[-1], np.uint64)
    for position in range(width):
        rolling_hashes *= HASH_MULTIPLIER
        rolling_hashes += padded_hashes[position : position + starts[-1]]
    sizes = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    return sorted_unique_per_list(
        mix64(rolling_hashes[concat_ranges(starts[:-1], sizes)]), sizes
    )


def shingles(text: Column, width: int) -> Column:
    """Return the hashes from ``compute_shingle_sets`` as an array column."""
    return make_text_udf(partial(_compute_shingle_lists, width=width), "array<long>")(
        text
    )


def reach(size: Column, max_overlap: Column, percent: int) -> Column:
    """Return the largest set size that can match a set of ``size``, given at most ``max_overlap`` in common."""
    return (
        call_function("div", max_overlap.cast("long") * (100 + percent), lit(percent))
        - size
    )


def verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Return the (``node``, ``other``) pairs whose exact Jaccard similarity is at least ``percent``.

    ``shingle_sets`` maps each ``node`` to its ``shingles``. Both joins are salted because either
    side of the pairs may have hot keys.
    """
    joined = pairs
    for join_key, salt_col in [("node", "other"), ("other", "node")]:
        lookup_df = shingle_sets.select(
            col("node").alias(join_key), col("shingles").alias(f"{join_key}_set")
        )
        joined = salted_join(
            joined, lookup_df, join_key, salt_col, sizes=pairs.groupBy(join_key).count()
        )
    overlap = F.size(array_intersect("node_set", "other_set")).cast("long")
    total_size = F.size("node_set").cast("long") + F.size("other_set")
    return joined.filter(overlap * (100 + percent) >= total_size * percent).select(
        "node", "other"
    )


def _compute_shingle_lists(texts: pa.Array, width: int) -> pa.Array:
    hashes, sizes = compute_shingle_sets(texts, width)
    return to_list_array(hashes.view(np.int64), sizes)
