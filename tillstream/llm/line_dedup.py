"""Remove duplicate and near-duplicate lines using an exact set-similarity join.

Lines with the same token set form one *node*, numbered in order of first occurrence. A node has a
*posting* for each token in its prefix of rarest tokens. Each token's postings are partitioned into
*tiles* of bounded size, where length, position and bitmap filters prune pairs before verification.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    first,
    greatest,
    inline,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    replace,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillstream.functions.binding import bind
from tillstream.llm import line_sets
from tillstream.llm.corpus import (
    PassthroughColumns,
    carried,
    text_key,
    text_or_empty,
    join_text,
    working_on,
)
from tillstream.llm.shingles import verify_candidate_pairs, reach, shingles
from tillstream.llm.vectors import make_text_udf
from tillstream.operators.skew import apply_bloom_filter, salted_join
from tillstream.storage.workspace import Workspace

_MIN_INDEX_POSTINGS = 256


def dedup_lines(
    documents: DataFrame,
    percent: int = 80,
    tile_size: int = 4096,
    carry: PassthroughColumns = (),
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, ``n_lines`` and ``removed_lines`` per row.

    Lines are split on line feeds and numbered from 0. Tokens are split on ASCII whitespace, with
    A to Z lowercased. A line is removed if its token set has a Jaccard similarity of at least
    ``percent`` with that of any earlier line, whether or not that line was removed. Lines are
    ordered by document id (nulls last), then by line number. Blank lines are always kept.

    A null text stays null; null and empty texts have no lines. Rows with the same id and text count
    as one document and get the same result; different texts with the same id are ordered by hash.
    Empty input gives empty output. ``tile_size`` bounds the work per tile and does not affect the
    result.
    """
    if not 0 < percent <= 100 or tile_size < 1:
        raise ValueError("percent must be from 1 to 100, and tile_size positive")
    with working_on(documents) as workspace:
        nodes, exact_duplicates = _group_lines_by_token_set(
            documents, percent, tile_size, workspace
        )
        near_duplicates = nodes.join(
            _find_duplicate_nodes(nodes, documents, percent, tile_size, workspace),
            "node",
        )
        removals = workspace.keep(
            exact_duplicates.union(near_duplicates.select("text_key", "line_no"))
            .groupBy("text_key")
            .agg(sort_array(collect_set("line_no")).alias("removed"))
        )

    def drop_removed_lines(lines: Column) -> Column:
        kept_line_nos = array_except(sequence(lit(0), size(lines) - 1), "removed")
        return array_join(
            transform(kept_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    text = col("text").cast("string")
    cleaned_text = when(isnull("removed"), text).otherwise(
        bind(_lines(text), drop_removed_lines)
    )
    newline_count = octet_length(text) - octet_length(replace(text, lit("\n")))
    keyed_docs = documents.select(carried(carry), text_key(), "text")
    return keyed_docs.join(removals.hint("shuffle_hash"), "text_key", "left").select(
        "row.*",
        cleaned_text.alias("text"),
        when(text != "", newline_count + 1).otherwise(0).alias("n_lines"),
        coalesce("removed", array()).alias("removed_lines"),
    )


def _lines(text: Column) -> Column:
    return split(text, "\n")


def _compute_frequency_classes(documents: DataFrame) -> np.ndarray:
    """Return corpus-wide token frequency classes as a one-megabyte table indexed by token hash.

    Hash collisions overestimate frequencies. The join is correct for any token ordering as long as
    all lines use the same one; a more accurate ordering only reduces the number of candidates.
    """
    texts = documents.select(text_or_empty().alias("text"))
    partial_counts = texts.mapInArrow(line_sets.count_tokens, line_sets.COUNTS_SCHEMA)
    totals = partial_counts.repartition("stripe").mapInArrow(
        line_sets.add_counts, line_sets.COUNTS_SCHEMA
    )
    return line_sets.frequency_class(
        line_sets.build_count_table(totals.toArrow().to_batches())
    )


def _group_lines_by_token_set(
    documents: DataFrame, percent: int, tile_size: int, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return a node for the first line with each token set, and the locations of its duplicates."""
    broadcast_classes = documents.sparkSession.sparkContext.broadcast(
        _compute_frequency_classes(documents)
    )
    build_sketches = partial(line_sets.outlines, percent=percent, rare_below=tile_size)
    sketch_udf = make_text_udf(
        lambda lines: build_sketches(lines, broadcast_classes.value),
        line_sets.SKETCH_SCHEMA,
    )
    location = struct(isnull("text_key.doc_id").alias("unnamed"), "text_key", "line_no")
    with Workspace(documents.sparkSession) as temp_workspace:
        lines = temp_workspace.stage(
            documents.select(text_key(), text_or_empty().alias("text"))
            .select(
                "text_key", posexplode(_lines(col("text"))).alias("line_no", "line")
            )
            .select(location.alias("place"), sketch_udf(col("line")).alias("outline"))
            .select("place", "outline.*")
            .filter("size(parts) > 0")
        )
        first_occurrences = lines.groupBy("digest").agg(
            count("*").alias("count"),
            F.min("place").alias("first"),
            first("parts").alias("parts"),
        )
        nodes = workspace.stage(
            first_occurrences.select(
                "digest", "count", "parts", "first.text_key", "first.line_no"
            )
            .orderBy(asc_nulls_last("text_key.doc_id"), "text_key.text_hash", "line_no")
            .withColumn("node", monotonically_increasing_id())
        )
        duplicate_groups = nodes.filter("count > 1").select(
            "digest", "count", location.alias("first")
        )
        candidate_lines = apply_bloom_filter(
            lines.select("digest", "place"), duplicate_groups, ["digest"]
        )
        duplicates = salted_join(
            candidate_lines, duplicate_groups, "digest", "place", sizes=duplicate_groups
        )
        duplicates = duplicates.filter("place != first").select(
            "place.text_key", "place.line_no"
        )
        return nodes, workspace.stage(duplicates)


def _find_duplicate_nodes(
    nodes: DataFrame,
    documents: DataFrame,
    percent: int,
    tile_size: int,
    workspace: Workspace,
) -> DataFrame:
    """Return each ``node`` that matches an earlier node.

    One match is enough, so the first pass verifies only each node's best candidate per tile. This
    resolves a large cluster of similar lines in linear time. The second pass takes the unmatched
    nodes that still have unchecked candidates and compares them with every posting of the relevant
    tokens.
    """

    def verify_candidates(candidates: DataFrame) -> DataFrame:
        token_sets = workspace.stage(
            _load_token_sets(candidates, nodes, documents, workspace)
        )
        matches = verify_candidate_pairs(
            candidates.select("node", "other").distinct(), token_sets, percent
        )
        return workspace.stage(matches.select("node").distinct())

    postings = _build_postings(nodes, percent)
    frequent_postings = postings.filter("NOT is_rare")
    posting_counts = frequent_postings.groupBy("token").count()
    hot_tokens = workspace.stage(posting_counts.filter(col("count") > tile_size))
    frequent_postings = salted_join(
        frequent_postings, hot_tokens, "token", "node", "left", sizes=hot_tokens
    )
    postings_with_counts = postings.filter("is_rare").unionByName(
        frequent_postings, allowMissingColumns=True
    )
    salt = pmod(xxhash64("node"), ceil(coalesce("count", lit(1)) / tile_size))
    tiles = postings_with_counts.select(
        (shiftleft(salt, 32) + col("token")).alias("tile"), "posting.*"
    )
    best_pairs = workspace.stage(
        _generate_candidate_pairs(tiles, line_sets.best_candidates, percent)
    )
    matched_nodes = verify_candidates(best_pairs)

    unresolved_nodes = (
        best_pairs.filter("has_more").select("node").join(matched_nodes, "node", "anti")
    )
    unmatched_hot_postings = frequent_postings.filter("count IS NOT NULL").join(
        matched_nodes, "node", "anti"
    )
    probe_postings = workspace.stage(
        _build_postings(
            apply_bloom_filter(nodes, unresolved_nodes, ["node"]).join(
                unresolved_nodes, "node", "semi"
            ),
            percent,
        )
        .select("token", "node", "posting")
        .union(unmatched_hot_postings.select("token", "node", "posting"))
    )
    index_postings = apply_bloom_filter(
        postings.select("token", "node", "posting"), probe_postings, ["token"]
    )
    tiles = _build_join_tiles(probe_postings, index_postings, tile_size, workspace)
    remaining_pairs = workspace.stage(
        _generate_candidate_pairs(tiles, line_sets.all_candidates, percent)
    )
    return matched_nodes.union(verify_candidates(remaining_pairs))


def _build_postings(nodes: DataFrame, percent: int) -> DataFrame:
    parts = nodes.select("node", inline("parts"))
    tokens = parts.select("*", posexplode("prefix").alias("position", "token"))
    max_match_size = reach(col("size"), col("size") - col("position"), percent).alias(
        "reach"
    )
    return tokens.select(
        "token",
        "node",
        (col("position") < col("rare")).alias("is_rare"),
        struct("node", "size", max_match_size, "low", "high").alias("posting"),
    )


def _build_join_tiles(
    probe_postings: DataFrame,
    index_postings: DataFrame,
    tile_size: int,
    workspace: Workspace,
) -> DataFrame:
    """Replicate postings so that each probe/index pair for a token shares exactly one tile."""
    is_probe = col("seeks")
    postings = probe_postings.withColumn("seeks", lit(True)).union(
        index_postings.withColumn("seeks", lit(False))
    )
    # A small probe side is cheap to replicate, so split the index side into smaller buckets.
    index_bucket_size = least(
        greatest(count_if(is_probe), lit(_MIN_INDEX_POSTINGS)), lit(tile_size)
    )
    grid_shapes = workspace.stage(
        postings.groupBy("token")
        .agg(
            count("*").alias("count"),
            ceil(count_if(is_probe) / tile_size).alias("height"),
            ceil(count_if(~is_probe) / index_bucket_size).alias("width"),
        )
        .filter("height > 0")
    )
    bucket = pmod(
        xxhash64("node"), when(is_probe, col("height")).otherwise(col("width"))
    )
    other_side_buckets = sequence(
        lit(0), when(is_probe, col("width")).otherwise(col("height")) - 1
    )
    replicated = salted_join(
        postings, grid_shapes, "token", "node", sizes=grid_shapes
    ).select(
        "token",
        "seeks",
        "posting",
        bucket.alias("own"),
        explode(other_side_buckets).alias("across"),
    )
    tile_id = when(is_probe, xxhash64("token", "own", "across")).otherwise(
        xxhash64("token", "across", "own")
    )
    return replicated.select(tile_id.alias("tile"), "seeks", "posting.*")


def _generate_candidate_pairs(
    tiles: DataFrame, search_fn: Callable, percent: int
) -> DataFrame:
    """Return candidate pairs, which may contain duplicates.

    Task retries may select different pairs, so materialise the result before any shuffle.
    """
    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile")
    return sorted_tiles.mapInArrow(
        partial(search_fn, percent=percent), line_sets.CANDIDATES_SCHEMA
    )


def _load_token_sets(
    candidates: DataFrame, nodes: DataFrame, documents: DataFrame, workspace: Workspace
) -> DataFrame:
    """Reload the full token set of each node in a candidate pair from its source document."""
    candidate_nodes = candidates.select(explode(array("node", "other")).alias("node"))
    locations = apply_bloom_filter(
        nodes.select("node", "text_key", "line_no"), candidate_nodes, ["node"]
    )
    line_refs_by_doc = workspace.stage(
        locations.join(candidate_nodes.distinct(), "node")
        .groupBy("text_key")
        .agg(collect_list(struct("node", "line_no")).alias("wanted"))
    )

    def attach_line_text(lines: Column) -> Column:
        return transform(
            "wanted", lambda ref: ref.withField("line", lines[ref["line_no"]])
        )

    lines = join_text(line_refs_by_doc, documents).select(
        inline(bind(_lines(col("text")), attach_line_text))
    )
    return lines.select("node", shingles(col("line"), 1).alias("shingles"))
