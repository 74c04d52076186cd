"""Exact deduplication by progressive refinement: length, then prefix hash, then full hash."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from tillstream.llm.corpus import (
    PassthroughColumns,
    carried,
    lower_ascii,
    row_key,
    replicate_rows,
    text_or_empty,
    working_on,
)
from tillstream.operators.skew import (
    find_duplicate_keys,
    with_bloom_flag,
    apply_bloom_filter,
    salted_join,
)


def find_exact_duplicates(
    documents: DataFrame, prefix_chars: int = 128, carry: PassthroughColumns = ()
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size`` and ``kept`` for each input row.

    Texts are compared after ASCII lowercasing, with null treated as empty. In each duplicate
    group, the row with the largest id is kept. Null ids sort lowest, and if several rows tie on
    id, exactly one is kept. Empty input produces empty output.

    Only texts that share both their length and their first ``prefix_chars`` characters with
    another are normalised and hashed in full. A map-side Bloom filter selects these candidates,
    so the text is never shuffled. A false positive just ends up in a singleton group.
    """
    text = text_or_empty()
    rows = documents.select(
        carried(carry),
        text.alias("text"),
        octet_length(text).alias("length"),
        xxhash64(lower_ascii(substring(text, 1, prefix_chars))).alias("prefix"),
    )
    with working_on(documents) as workspace:
        blocking_keys = workspace.stage(rows.select("length", "prefix"))
        length_matches = apply_bloom_filter(
            blocking_keys, find_duplicate_keys(blocking_keys, "length"), ["length"]
        )
        candidate_keys = find_duplicate_keys(length_matches, "length", "prefix")
        digest = when(col("maybe_wanted"), unhex(sha2(lower_ascii(col("text")), 256)))
        hashed = workspace.keep(
            with_bloom_flag(rows, candidate_keys, ["length", "prefix"]).select(
                "row",
                digest.alias("digest"),
                monotonically_increasing_id().alias("row_no"),
            )
        )
        candidates = hashed.filter("digest IS NOT NULL")
        groups = workspace.keep(
            candidates.groupBy("digest").agg(
                count("*").alias("count"),
                F.max(struct("row", "row_no")).alias("winner"),
            )
        )
    labeled_candidates = salted_join(
        candidates, groups, "digest", "row_no", sizes=groups
    ).select(
        "row.*",
        col("winner.row.doc_id").alias("keep_id"),
        col("count").alias("group_size"),
        (col("row_no") == col("winner.row_no")).alias("kept"),
    )
    singletons = hashed.filter("digest IS NULL").select(
        "row.*", "row.doc_id", lit(1), lit(True)
    )
    return labeled_candidates.union(singletons)


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all their columns."""
    return replicate_rows(
        documents, find_exact_duplicates(documents, carry=[row_key()]), col("kept")
    )
