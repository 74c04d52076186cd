"""Executor-side steps of the set-similarity join between lines.

The filters follow Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection",
WWW 2008, and Sandes et al., "Bitmap Filter", Information Systems 2020.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstream.llm.vectors import (
    to_list_array,
    to_struct_array,
    offsets,
    parent_indices,
    run_start_mask,
    compute_set_digests,
    slices,
    sorted_unique_per_list,
    concat_ranges,
    hash_words,
)

# Fixed shape of the token count table, which is indexed by token hash.
_STRIPES, _STRIPE_SLOTS = 256, 4096

COUNTS_SCHEMA = "stripe int, counts array<long>"
SKETCH_SCHEMA = (
    "digest binary, "
    "parts array<struct<size: int, low: long, high: long, prefix: array<int>, rare: int>>"
)
CANDIDATES_SCHEMA = "node long, other long, has_more boolean"

# A 128-bit bitmap can distinguish unrelated sets of up to roughly this many tokens.
_PART_TOKENS = 160
_POSTINGS_PER_BLOCK = 100_000
_PAIRS_PER_BLOCK = 250_000


def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the token count table for one partition's texts."""
    table = np.zeros(_STRIPES * _STRIPE_SLOTS, np.int64)
    for batch in batches:
        for block in slices(pc.binary_length(batch["text"]).to_numpy(), 1 << 20):
            np.add.at(table, _hashes_to_slots(hash_words(batch["text"][block])[0]), 1)
    yield _table_to_stripes(table)


def add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield _table_to_stripes(build_count_table(batches))


def build_count_table(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    """Sum the given stripes into one flat count table."""
    table = np.zeros((_STRIPES, _STRIPE_SLOTS), np.int64)
    for batch in batches:
        stripes = batch["counts"].flatten().to_numpy().reshape(-1, _STRIPE_SLOTS)
        for stripe_id, counts in zip(batch["stripe"].to_numpy(), stripes):
            table[stripe_id] += counts
    return table.ravel()


def frequency_class(counts: np.ndarray | int) -> np.ndarray:
    """Quantise counts to one byte on a logarithmic scale."""
    return np.minimum(6 * np.log2(np.maximum(counts, 1)), 255).astype(np.uint8)


def outlines(
    lines: pa.Array, classes: np.ndarray, percent: int, rare_below: int
) -> pa.Array:
    """Build a sketch of each line's token set: a ``digest`` and the ``parts`` used in the join.

    Each part has a ``size``, a token bitmap in ``low`` and ``high``, and a ``prefix`` of its rarest
    tokens, long enough that any match must share one. The first ``rare`` prefix tokens occur fewer
    than ``rare_below`` times in the corpus.

    Long lines are hash-partitioned into 2, 4, 8 ... parts to keep the bitmaps selective. No matches
    are lost: if two sets are similar, so is at least one pair of their corresponding parts. The
    smaller line of a pair determines the number of parts, so each line is split at every depth that
    a matching line could require.
    """
    hashes, counts = hash_words(lines)
    ranked_tokens = (
        classes[_hashes_to_slots(hashes)].astype(np.uint64) << 56 | hashes >> 8
    )
    tokens, sizes = sorted_unique_per_list(ranked_tokens, counts)
    token_line_ids = parent_indices(sizes)
    min_depths = _split_depths(_min_overlap(sizes, percent))
    max_depths = _split_depths(sizes)

    parts, part_line_ids = [], []
    for depth in range(max_depths.max() + 1):
        mask = ((min_depths <= depth) & (depth <= max_depths))[token_line_ids]
        part_tokens = tokens[mask]
        part_ids = token_line_ids[mask]
        if depth:
            part_ids = part_ids << depth | (part_tokens >> 7 & (1 << depth) - 1).view(
                np.int64
            )
            order = np.argsort(part_ids, kind="stable")
            part_tokens = part_tokens[order]
            part_ids = part_ids[order]
        part_starts = np.flatnonzero(run_start_mask(part_ids))
        parts.append(
            _build_part_sketches(part_tokens, part_starts, depth, percent, rare_below)
        )
        part_line_ids.append(part_ids[part_starts] >> depth)
    part_line_ids = np.concatenate(part_line_ids)
    sorted_parts = pa.concat_arrays(parts).take(
        np.argsort(part_line_ids, kind="stable")
    )
    return to_struct_array(
        digest=compute_set_digests(tokens, sizes),
        parts=to_list_array(
            sorted_parts, np.bincount(part_line_ids, minlength=len(lines))
        ),
    )


def best_candidates(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    """Yield each line's closest earlier candidate in its tiles, and whether it has others."""
    for postings in _iter_tile_blocks(batches):
        for later, earlier, distance in _iter_candidate_pairs(postings, percent):
            node = postings["node"][later]
            other = postings["node"][earlier]
            order = np.lexsort((other, distance, node))
            node, other = node[order], other[order]
            best_idx = np.flatnonzero(run_start_mask(node))
            has_more = np.minimum.reduceat(other, best_idx) != np.maximum.reduceat(
                other, best_idx
            )
            yield pa.record_batch(
                {"node": node[best_idx], "other": other[best_idx], "has_more": has_more}
            )


def all_candidates(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    """Yield all earlier index-side candidates for each probe posting (where ``seeks`` is true)."""
    for postings in _iter_tile_blocks(batches):
        for later, earlier, _ in _iter_candidate_pairs(postings, percent):
            is_probe_index_pair = postings["seeks"][later] & ~postings["seeks"][earlier]
            pairs = np.unique(
                postings["node"][np.stack([later, earlier])[:, is_probe_index_pair]],
                axis=1,
            )
            has_more = np.zeros(pairs.shape[1], bool)
            yield pa.record_batch(
                {"node": pairs[0], "other": pairs[1], "has_more": has_more}
            )


def _hashes_to_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes & _STRIPES * _STRIPE_SLOTS - 1).view(np.int64)


def _table_to_stripes(table: np.ndarray) -> pa.RecordBatch:
    stripes = table.reshape(_STRIPES, _STRIPE_SLOTS)
    nonempty_ids = np.flatnonzero(stripes.any(axis=1)).astype(np.int32)
    counts = to_list_array(
        stripes[nonempty_ids].ravel(), np.full(len(nonempty_ids), _STRIPE_SLOTS)
    )
    return pa.record_batch({"stripe": nonempty_ids, "counts": counts})


def _min_overlap(sizes: np.ndarray, percent: int) -> np.ndarray:
    return (sizes * percent + 99) // 100


def _split_depths(sizes: np.ndarray) -> np.ndarray:
    return np.searchsorted(_PART_TOKENS << np.arange(32), sizes)


def _build_part_sketches(
    tokens: np.ndarray,
    part_starts: np.ndarray,
    depth: int,
    percent: int,
    rare_below: int,
) -> pa.StructArray:
    sizes = np.diff(part_starts, append=len(tokens))
    bits = np.uint64(1) << (tokens & 63)
    high = np.bitwise_xor.reduceat(bits * (tokens >> 6 & 1), part_starts)
    low = np.bitwise_xor.reduceat(bits, part_starts) ^ high
    prefix_sizes = sizes - _min_overlap(sizes, percent) + 1
    prefix = tokens[concat_ranges(part_starts, prefix_sizes)]
    is_rare = prefix >> 56 < frequency_class(rare_below)
    return to_struct_array(
        size=sizes.astype(np.int32),
        low=low.view(np.int64),
        high=high.view(np.int64),
        prefix=to_list_array(((prefix >> 24) + depth).astype(np.int32), prefix_sizes),
        rare=np.add.reduceat(is_rare, offsets(prefix_sizes)[:-1], dtype=np.int32),
    )


def _iter_tile_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[dict[str, np.ndarray]]:
    """Rebatch postings sorted by ``tile`` into blocks of whole tiles, each tile sorted by size."""

    def to_sorted_columns(table: pa.Table) -> dict[str, np.ndarray]:
        sort_key = (
            np.cumsum(run_start_mask(table["tile"].to_numpy())) << 32
            | table["size"].to_numpy()
        )
        order = np.argsort(sort_key)
        return {name: table[name].to_numpy()[order] for name in table.column_names}

    buffered, rows_since_flush = [], 0
    for batch in batches:
        buffered.append(batch)
        rows_since_flush += len(batch)
        if rows_since_flush >= _POSTINGS_PER_BLOCK:
            table = pa.Table.from_batches(buffered)
            tiles = table["tile"].to_numpy()
            last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
            yield to_sorted_columns(table[:last_tile_start])
            buffered = table[last_tile_start:].to_batches()
            rows_since_flush = 0
    if buffered:
        yield to_sorted_columns(pa.Table.from_batches(buffered))


def _iter_candidate_pairs(
    postings: dict[str, np.ndarray], percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (later index, earlier index, Hamming distance) for same-tile pairs passing all filters."""
    size = postings["size"]
    max_match_size = postings["reach"]
    node = postings["node"]
    # View as unsigned: for signed integers, NumPy counts the bits of the absolute value.
    low = postings["low"].view(np.uint64)
    high = postings["high"].view(np.uint64)
    tile_key = np.cumsum(run_start_mask(postings["tile"])) << 32
    index = np.arange(len(tile_key))
    # Length and position filters: pair each set with those after it, up to its maximum match size.
    pair_counts = np.maximum(
        np.searchsorted(tile_key + size, tile_key + max_match_size, "right")
        - index
        - 1,
        0,
    )
    for block in slices(pair_counts, _PAIRS_PER_BLOCK):
        small = np.repeat(index[block], pair_counts[block])
        large = concat_ranges(index[block] + 1, pair_counts[block])
        # Bitmap filter: each differing bit implies at least one token in the symmetric difference.
        distance = np.bitwise_count(low[small] ^ low[large]).astype(np.int32)
        distance += np.bitwise_count(high[small] ^ high[large])
        passes_bitmap = distance * (100 + percent) <= (size[small] + size[large]) * (
            100 - percent
        )
        small = small[passes_bitmap]
        large = large[passes_bitmap]
        distance = distance[passes_bitmap]
        is_candidate = (max_match_size[large] >= size[small]) & (
            node[small] != node[large]
        )
        small = small[is_candidate]
        large = large[is_candidate]
        distance = distance[is_candidate]
        swap = node[small] > node[large]
        yield np.where(swap, small, large), np.where(swap, large, small), distance
