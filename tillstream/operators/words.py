"""Word counts over lines of text. Words are split on single spaces and are not normalized."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    desc,
    inline,
    lit,
    pmod,
    unix_date,
    xxhash64,
    zeroifnull,
)

from tillstream.functions.clock import utc_date
from tillstream.functions.text import is_non_empty, explode_on_spaces
from tillstream.operators.ranking import top_per_group

# A frequent-items sketch tracking m items over n inputs has an error below _SKETCH_ERROR * n / m.
_SKETCH_ERROR = 3.5


def count_words(lines: DataFrame) -> DataFrame:
    """Count each word, including the empty tokens produced by extra spaces."""
    return (
        lines.select(explode_on_spaces("line_text").alias("word"))
        .groupBy("word")
        .count()
    )


def daily_word_counts(lines: DataFrame) -> DataFrame:
    dated_df = lines.withColumn("word_date", utc_date("received_at"))
    words = dated_df.select("word_date", explode_on_spaces("line_text").alias("word"))
    by_day = words.filter(is_non_empty("word")).groupBy("word_date", "word")
    return by_day.agg(count("*").alias("occurrences"))


def rising_words(daily: DataFrame, limit: int = 20) -> DataFrame:
    """Return each day's top words in ``daily_word_counts`` by growth since the prior date."""
    previous_day = (
        Window.partitionBy("word").orderBy(unix_date("word_date")).rangeBetween(-1, -1)
    )
    trending = (
        daily.withColumn(
            "previous", zeroifnull(F.sum("occurrences").over(previous_day))
        )
        .withColumn("rise", col("occurrences") - col("previous"))
        .filter("rise > 0")
    )
    top_words = top_per_group(trending, ["word_date"], [desc("rise"), "word"], limit)
    return top_words.select(
        "word_date", "place", "word", "occurrences", "previous", "rise"
    )


def build_word_sketches(
    lines: DataFrame, min_share: float, epsilon: float, num_shards: int = 16
) -> DataFrame:
    """Build fixed-size sketches holding every word with at least ``min_share`` of all occurrences.

    The count error is at most ``epsilon`` times the total word count. Words are hash-partitioned
    across ``num_shards`` sketches so that merging the partial sketches is also parallelized.
    """
    k = math.ceil(1 / (min_share - 2 * epsilon))
    max_items_tracked = max(k, math.ceil(_SKETCH_ERROR / epsilon))
    top_k = call_function("approx_top_k", col("word"), lit(k), lit(max_items_tracked))
    words = lines.select(explode_on_spaces("line_text").alias("word")).filter(
        is_non_empty("word")
    )
    shard = pmod(xxhash64("word"), lit(num_shards)).alias("shard")
    return words.groupBy(shard).agg(top_k.alias("top"), count("*").alias("words"))


def frequent_words(sketches: DataFrame, min_share: float, epsilon: float) -> DataFrame:
    """Return the words from ``build_word_sketches`` whose true share may reach ``min_share``."""
    with_total = sketches.withColumn(
        "total_words", F.sum("words").over(Window.partitionBy())
    )
    candidates = with_total.select(
        inline("top").alias("word", "estimate"), "total_words"
    )
    return candidates.filter(
        col("estimate") >= (min_share - epsilon) * col("total_words")
    )
