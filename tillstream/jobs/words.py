"""Jobs that count the words in a stream of text lines."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillstream.operators import words
from tillstream.storage.files import SharedPath
from tillstream.storage.tables import MERGE_SUM, KeyedTable
from tillstream.streaming.runner import Run
from tillstream.streaming.sinks import BatchSink, FanoutSink, Sink


def start_word_count(lines: DataFrame, counts: Sink, run: Run) -> StreamingQuery:
    """Emit the running count of every word after each batch."""
    return run.start("word-count", words.count_words(lines), counts, "complete")


def daily_words_table(path: SharedPath) -> KeyedTable:
    return KeyedTable(path, ["word_date", "word"], MERGE_SUM)


def start_daily_word_count(
    lines: DataFrame, daily: KeyedTable, run: Run
) -> StreamingQuery:
    """Add each batch to the stored counts per day and word. The query itself is stateless."""
    return run.start("daily-words", lines, FanoutSink((words.daily_word_counts, daily)))


def start_frequent_words(
    lines: DataFrame,
    output: BatchSink,
    run: Run,
    share: float = 0.002,
    error: float = 0.0005,
) -> StreamingQuery:
    """After each batch, emit words whose relative frequency reaches ``share``, within ``error``."""
    sink = FanoutSink(
        (lambda sketches: words.frequent_words(sketches, share, error), output)
    )
    return run.start(
        "frequent-words",
        words.build_word_sketches(lines, share, error),
        sink,
        "complete",
    )
