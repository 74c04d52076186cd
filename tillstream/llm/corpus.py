"""Shared helpers for corpus operators: tokenization, row keys, and joins back to the documents."""

import string
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    sequence,
    struct,
    translate,
    when,
    xxhash64,
)

from tillstream.operators.skew import apply_bloom_filter
from tillstream.storage.workspace import Workspace

PassthroughColumns = Sequence[Column | str]

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOW_RESOURCE_CONF = {
    # Clean up each step's shuffle files as soon as its table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Limit Arrow batch size: a task holds several off-heap copies of each batch it sends to Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def lower_ascii(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    # On plain ASCII, lower() gives the same result many times faster than translate().
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def carried(carry: PassthroughColumns) -> Column:
    """Pack ``doc_id`` and the passthrough columns into a ``row`` struct that sorts by id first."""
    return struct(col("doc_id").cast("long").alias("doc_id"), *carry).alias("row")


@contextmanager
def working_on(documents: DataFrame) -> Iterator[Workspace]:
    """Yield a workspace, temporarily applying session settings that reduce disk and memory use."""
    conf = documents.sparkSession.conf
    original_conf = {key: conf.get(key) for key in _LOW_RESOURCE_CONF}
    for key, value in _LOW_RESOURCE_CONF.items():
        conf.set(key, value)
    try:
        with Workspace(documents.sparkSession) as workspace:
            yield workspace
    finally:
        for key, value in original_conf.items():
            conf.set(key, value)


def text_key() -> Column:
    """Build a text join key that tolerates null or duplicate ids and avoids skew on equal texts."""
    return carried([xxhash64(text_or_empty()).alias("text_hash")]).alias("text_key")


def join_text(keyed_rows: DataFrame, documents: DataFrame) -> DataFrame:
    """Join in ``text`` on ``text_key``. A Bloom filter drops most unneeded texts pre-shuffle."""
    texts = apply_bloom_filter(
        documents.select(text_key(), text_or_empty().alias("text")),
        keyed_rows,
        ["text_key"],
    )
    return keyed_rows.join(texts.dropDuplicates(["text_key"]), "text_key")


def row_key() -> Column:
    """Build a key that identifies a row by its id and a hash of all its columns."""
    row_hash = xxhash64(struct("*").cast("string"), col("text").isNull())
    return carried([row_hash.alias("row_hash")]).alias("row_key")


def replicate_rows(
    documents: DataFrame, decisions: DataFrame, copies: Column
) -> DataFrame:
    """Repeat each distinct row of ``documents`` by the sum of ``copies`` for its ``row_key``."""
    copy_counts = decisions.groupBy("row_key").agg(
        F.sum(copies.cast("long")).alias("copies")
    )
    distinct_rows = documents.select(
        row_key(), struct("*").alias("row")
    ).dropDuplicates(["row_key"])
    selected_rows = distinct_rows.join(copy_counts.filter("copies > 0"), "row_key")
    return selected_rows.select("row", explode(sequence(lit(1), "copies"))).select(
        "row.*"
    )
