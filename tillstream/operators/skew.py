"""Key salting and Bloom filter helpers for batch joins on skewed data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillstream.functions.clock import floor_div
from tillstream.streaming.runner import SHUFFLE_PARTITIONS_KEY

_ROWS_PER_SALT = 64
_HOT_KEYS_PER_TASK = 4

# Bloom filter dimensions: maximum row count and 64-bit words per row, 4 MiB in total.
_SIEVE_ROWS, _ROW_WORDS = 1 << 14, 32


def get_shuffle_task_count(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY))


def find_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return the keys that occur more than once, with their ``count``."""
    return df.groupBy(*keys).count().filter("count > 1")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    salt_by: str,
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left or semi join on ``key``, salting the hot keys of ``left``.

    Left rows with a hot key are salted with a hash of ``salt_by``, and the matching right rows are
    replicated for each salt value. Only the hot key list is broadcast. It is capped at four entries
    per task, so any key cut from it holds less than a quarter of the average rows per task.

    ``sizes`` can supply a precomputed row ``count`` per key; otherwise it is derived from ``left``.
    """
    num_tasks = get_shuffle_task_count(left)
    sizes = left.groupBy(key).count() if sizes is None else sizes
    salts_needed = least(ceil(col("count") / _ROWS_PER_SALT), lit(num_tasks))
    hot_keys = broadcast(
        sizes.filter(col("count") > _ROWS_PER_SALT)
        .orderBy(desc("count"), key)
        .limit(_HOT_KEYS_PER_TASK * num_tasks)
        .select(key, salts_needed.alias("_lanes"))
    )
    num_salts = coalesce("_lanes", lit(1))
    salted = left.join(hot_keys, key, "left").withColumn(
        "_lane", pmod(xxhash64(salt_by), num_salts)
    )
    replicated = right.join(hot_keys, key, "left").withColumn(
        "_lane", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted.drop("_lanes")
        .join(replicated.drop("_lanes"), [key, "_lane"], how)
        .drop("_lane")
    )


def with_bloom_flag(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``maybe_wanted``, which is false only for rows whose keys are not in ``keys_df``.

    The keys of ``keys_df`` are hashed into a fixed-size bitmap that is broadcast, so ``df`` is not
    shuffled. The false positive rate grows with the key count: one in seven at five million keys.
    """
    bit_index = pmod(xxhash64(*keys), lit(_SIEVE_ROWS * _ROW_WORDS * 64)).cast("int")
    position_cols = {
        "_row": bit_index % _SIEVE_ROWS,
        "_word": floor_div(bit_index, _SIEVE_ROWS) % _ROW_WORDS,
        "_bit": floor_div(bit_index, _SIEVE_ROWS * _ROW_WORDS).cast("int"),
    }
    words_sql = ",".join(
        f"bit_or(IF(_word = {n}, shiftleft(1L, _bit), 0L))" for n in range(_ROW_WORDS)
    )
    bitmap = (
        keys_df.withColumns(position_cols)
        .groupBy("_row")
        .agg(expr(f"array({words_sql}) AS _words"))
    )
    joined = df.withColumns(position_cols).join(broadcast(bitmap), "_row", "left")
    might_contain = expr("getbit(_words[_word], _bit) <=> 1")
    return joined.withColumn("maybe_wanted", might_contain).drop(
        *position_cols, "_words"
    )


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the rows flagged by ``with_bloom_flag``, as a cheap prefilter before an exact join."""
    return (
        with_bloom_flag(df, keys_df, keys).filter("maybe_wanted").drop("maybe_wanted")
    )
