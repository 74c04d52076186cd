"""64-bit SimHash fingerprints and near-duplicate search by Hamming distance.

See Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling", WWW 2007.
"""

import itertools
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    array_position,
    bit_count,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    get,
    greatest,
    inline,
    inline_outer,
    least,
    length,
    lit,
    log,
    lower,
    lpad,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract_all,
    rint,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tillstream.functions.binding import bind
from tillstream.llm.corpus import PassthroughColumns, carried, text_or_empty, working_on
from tillstream.operators.skew import (
    find_duplicate_keys,
    apply_bloom_filter,
    salted_join,
)
from tillstream.storage.workspace import Workspace

BITS = 64

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def informative_weight(term: Column, count: Column) -> Column:
    """Weight a term by its capped length, a proxy for rarity, and its log-scaled frequency.

    Unlike inverse document frequency, this needs no corpus, so stored fingerprints stay valid.
    """
    return least(length(term), lit(12)) * (1 + log(count))


@dataclass(frozen=True)
class HammingIndex:
    """A multi-table index for finding all fingerprints within Hamming distance ``radius``.

    The bits are split into ``blocks``. Two such fingerprints differ in at most ``radius`` blocks,
    so there is one table per combination of ``blocks - radius`` blocks. Each table groups by its
    blocks, which is equivalent to permuting them to the front and sorting. More blocks give more
    tables with smaller buckets. Buckets are searched in tiles of about twice ``lane_size`` entries.
    """

    radius: int = 3
    blocks: int = 6
    lane_size: int = 128

    def __post_init__(self):
        if not 0 <= self.radius < self.blocks <= BITS or self.lane_size < 1:
            raise ValueError(f"not a usable index: {self}")

    def masks(self) -> Column:
        """Return an array with the bit mask that each table groups by."""
        bounds = [BITS * block // self.blocks for block in range(self.blocks + 1)]
        block_masks = [
            (1 << end) - (1 << start) for start, end in itertools.pairwise(bounds)
        ]
        combinations = itertools.combinations(block_masks, self.blocks - self.radius)
        return array(
            *(_signed_long_literal(sum(combination)) for combination in combinations)
        )


def compute_fingerprints(
    documents: DataFrame,
    weight_fn: Callable[[Column, Column], Column] = informative_weight,
    passthrough_cols: PassthroughColumns = (),
) -> DataFrame:
    """Return each document's ``doc_id`` and ``fingerprint``, a long that depends only on its text.

    Terms are lower-cased runs of letters and digits. Each distinct term, weighted by ``weight_fn``,
    votes for the bits set in its hash and against the others. A tie leaves the bit unset, so a null
    text or one without terms gives 0. Rows with the same id, text and passthrough columns are
    deduplicated. Votes are aggregated map-side, so only one row of sums per document is shuffled.
    """
    # Append an empty term so that even an empty text produces a row to aggregate.
    words = regexp_extract_all(lower(text_or_empty()), lit(_TERM_PATTERN), 0)
    term_counts = bind(sort_array(array_append(words, "")), _run_lengths)
    terms = documents.select(
        carried(passthrough_cols),
        xxhash64(text_or_empty()).alias("text_hash"),
        term_counts.alias("terms"),
    ).select("row", "text_hash", inline_outer("terms"))
    # Round the weights to integers so that their sum does not depend on row order.
    votes = when(col("term") != "", rint(256 * weight_fn(col("term"), col("count"))))
    weighted_hashes = terms.select(
        "row",
        "text_hash",
        xxhash64("term").alias("hash"),
        zeroifnull(votes.cast("long")).alias("votes"),
    )
    bit_exprs = [
        f"IF(sum(votes * (shiftright(hash, {bit}) & 1)) * 2 > sum(votes), shiftleft(1L, {bit}), 0L)"
        for bit in range(BITS)
    ]
    fingerprint = expr(" | ".join(bit_exprs)).alias("fingerprint")
    return (
        weighted_hashes.groupBy("row", "text_hash")
        .agg(fingerprint)
        .select("row.*", "fingerprint")
    )


def hamming_distance(left: Column, right: Column) -> Column:
    return bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - hamming_distance(left, right) / BITS


def to_hex(fingerprint: Column) -> Column:
    return lower(lpad(F.hex(fingerprint), BITS // 4, "0"))


def find_hamming_pairs(
    df: DataFrame, index: HammingIndex = HammingIndex()
) -> DataFrame:
    """Return each pair of distinct ``fingerprint`` values within the radius once, smaller first.

    The result has ``fingerprint``, ``other`` and ``distance``. Rows that share a fingerprint are
    treated as one group and are not paired with each other. Null fingerprints are ignored.
    """
    with working_on(df) as workspace:
        matches = _find_neighbour_groups(
            workspace.stage(_group_by_fingerprint(df)), index, workspace
        )
        pairs = matches.select(
            "fingerprint", explode("partners.fingerprint").alias("other")
        )
        distance = hamming_distance(col("fingerprint"), col("other"))
        return workspace.keep(
            pairs.filter("fingerprint < other").withColumn("distance", distance)
        )


def with_neighbours(df: DataFrame, index: HammingIndex = HammingIndex()) -> DataFrame:
    """Add ``neighbours`` and ``first_near_id`` to rows with a ``doc_id`` and a ``fingerprint``.

    ``neighbours`` counts the other rows within the radius. ``first_near_id`` is the smallest id
    among them and the row itself. Both are null for a null fingerprint, and overwrite existing
    columns of the same name. Row pairs are never materialized.
    """
    with working_on(df) as workspace:
        input_df = workspace.keep(
            df.drop("neighbours", "first_near_id").select(
                "doc_id",
                "fingerprint",
                struct("*").alias("row"),
                monotonically_increasing_id().alias("row_no"),
            )
        )
        groups = workspace.stage(_group_by_fingerprint(input_df))
        neighbour_stats = _find_neighbour_groups(groups, index, workspace).select(
            "fingerprint",
            aggregate("partners.count", lit(0).cast("long"), lambda acc, x: acc + x),
            array_min("partners.first_id"),
        )
        totals = workspace.keep(
            groups.union(neighbour_stats)
            .groupBy("fingerprint")
            .agg(
                (F.sum("count") - 1).alias("neighbours"),
                F.min("first_id").alias("first_near_id"),
            )
        )
    joined = salted_join(
        input_df.filter("fingerprint IS NOT NULL"), totals, "fingerprint", "row_no"
    )
    joined = joined.unionByName(
        input_df.filter("fingerprint IS NULL"), allowMissingColumns=True
    )
    return joined.select("row.*", "neighbours", "first_near_id")


def _signed_long_literal(unsigned: int) -> Column:
    return lit(unsigned - (unsigned >> BITS - 1 << BITS)).cast("long")


def _run_lengths(words: Column) -> Column:
    """Run-length encode a sorted, non-empty array into structs of ``term`` and ``count``."""
    positions = sequence(lit(1), size(words))
    run_ends = F.filter(
        positions, lambda end: ~get(words, end - 1).eqNullSafe(get(words, end))
    )

    def to_term_counts(run_ends: Column) -> Column:
        return transform(
            run_ends,
            lambda end, i: struct(
                get(words, end - 1).alias("term"),
                (end - zeroifnull(get(run_ends, i - 1))).alias("count"),
            ),
        )

    return bind(run_ends, to_term_counts)


def _group_by_fingerprint(df: DataFrame) -> DataFrame:
    return (
        df.filter("fingerprint IS NOT NULL")
        .groupBy("fingerprint")
        .agg(F.count("*").alias("count"), F.min("doc_id").alias("first_id"))
    )


def _find_neighbour_groups(
    groups: DataFrame, index: HammingIndex, workspace: Workspace
) -> DataFrame:
    """Return the groups within the radius of each ``fingerprint`` as ``partners`` arrays.

    A fingerprint may have several rows, but each neighbouring group appears in exactly one of them.
    """
    masks = index.masks()
    entries = groups.select("*", posexplode(masks).alias("table", "mask")).withColumn(
        "bucket", xxhash64("table", col("fingerprint").bitwiseAND(col("mask")))
    )
    buckets = workspace.stage(find_duplicate_keys(entries, "bucket"))
    lane_counts = buckets.select(
        "bucket", ceil(col("count") / index.lane_size).alias("lanes")
    )
    entries = salted_join(
        apply_bloom_filter(entries, buckets, ["bucket"]),
        lane_counts,
        "bucket",
        "fingerprint",
        sizes=buckets,
    )

    # Hash-partition each bucket into lanes, and compare each pair of lanes in its own tile.
    replicated = entries.select(
        "*",
        pmod(xxhash64("fingerprint"), "lanes").alias("lane"),
        explode(sequence(lit(0), col("lanes") - 1)).alias("meets"),
    )
    member = struct("fingerprint", "count", "first_id", "lane", "meets")
    tiles = replicated.groupBy(
        "bucket", "table", least("lane", "meets"), greatest("lane", "meets")
    )
    tiles = tiles.agg(collect_list(member).alias("members"))

    def is_neighbour(entry: Column, candidate: Column) -> Column:
        diff_bits = entry["fingerprint"].bitwiseXOR(candidate["fingerprint"])
        table_matches = transform(masks, lambda mask: diff_bits.bitwiseAND(mask) == 0)
        return (
            bit_count(diff_bits).between(1, index.radius)
            & (candidate["lane"] == entry["meets"])
            & (array_position(table_matches, True) == col("table") + 1)
        )

    matches = transform(
        "members",
        lambda entry: struct(
            entry["fingerprint"].alias("fingerprint"),
            F.filter("members", lambda candidate: is_neighbour(entry, candidate)).alias(
                "partners"
            ),
        ),
    )
    return tiles.select(
        inline(F.filter(matches, lambda match: size(match["partners"]) > 0))
    )
