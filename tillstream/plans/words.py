"""Word count plans for the ``text_lines`` feed."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.jobs import words as jobs
from tillstream.operators.words import rising_words
from tillstream.sources.replay import Replay
from tillstream.storage.tables import SnapshotTable


def word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final snapshot of the streaming word count.

    Lines are split on single spaces, so extra spaces produce empty tokens, which are counted.
    Matching is case-sensitive.
    """
    with Replay(spark, data_dir) as replay:
        counts_table = SnapshotTable(replay.output("counts"))
        replay.play(jobs.start_word_count, replay.stream("text_lines"), counts_table)
        return counts_table.read()


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 words per day by day-over-day increase in count.

    Ranking by the increase surfaces each day's topics rather than words that are always common.
    """
    with Replay(spark, data_dir) as replay:
        daily_counts_table = jobs.daily_words_table(replay.output("daily-counts"))
        replay.play(
            jobs.start_daily_word_count, replay.stream("text_lines"), daily_counts_table
        )
        return rising_words(daily_counts_table.read())


def frequent_words_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters (words making up at least 0.2% of the text) in bounded memory.

    Exact counting needs state for every one-off token. This approximation has no false negatives,
    and each estimate's error is at most 0.05% of ``total_words``.
    """
    with Replay(spark, data_dir) as replay:
        frequent_words_table = SnapshotTable(replay.output("frequent-words"))
        replay.play(
            jobs.start_frequent_words, replay.stream("text_lines"), frequent_words_table
        )
        return frequent_words_table.read()
