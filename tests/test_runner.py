"""Test streaming output modes, triggers, query names and termination handling."""

import threading
import time
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.errors import (
    AnalysisException,
    IllegalArgumentException,
    StreamingQueryException,
)
from pyspark.sql.functions import assert_true, col, format_string, lit

from tests.support import MONDAY, AppendableFeed, await_queries, collect_sorted_rows
from tillstream.operators.loyalty import notifications
from tillstream.operators.words import count_words
from tillstream.sources.rate import read_rate_stream
from tillstream.storage.tables import AppendTable
from tillstream.streaming.runner import (
    STATE_PROVIDER_KEY,
    Trigger,
    await_any_termination,
    running,
)
from tillstream.streaming.sinks import FormatSink

NOOP_SINK = FormatSink("noop")


@pytest.fixture
def lines(folder):
    return AppendableFeed(folder, "text_lines")


@pytest.fixture
def live(run):
    return replace(run, trigger=None)


def line(text: str) -> dict:
    return {"received_at": MONDAY, "line_text": text}


@pytest.mark.parametrize(
    ("mode", "second_batch"),
    [("update", [("a", 2)]), ("complete", [("a", 2), ("b", 1)])],
)
def test_output_mode_determines_which_groups_are_emitted(
    folder, run, lines, mode, second_batch
):
    table = AppendTable(folder / "log")
    for text in ("a b", "a"):
        lines.add(line(text))
        await_queries(run.start("counts", count_words(lines.stream), table, mode))
    assert collect_sorted_rows(table.read()) == sorted(
        [("a", 1), ("b", 1), *second_batch]
    )


def test_rejects_unsupported_output_modes(run, lines):
    with pytest.raises(AnalysisException, match="(?i)complete"):
        run.start("stateless", lines.stream, NOOP_SINK, "complete")
    with pytest.raises(AnalysisException, match="(?i)append"):
        run.start("unbounded", count_words(lines.stream), NOOP_SINK, "append")


def test_run_config_applies_to_query_without_changing_session(spark, run, lines):
    lines.add(line("a"))
    counts_df = count_words(lines.stream)
    (query,) = await_queries(
        replace(run, parallelism=3).start("counts", counts_df, NOOP_SINK, "update")
    )
    (state,) = query.lastProgress.stateOperators
    assert state.numShufflePartitions == 3
    assert any(name.startswith("rocksdb") for name in state.customMetrics)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get(STATE_PROVIDER_KEY, None) is None


def test_processing_time_trigger_respects_interval(live, lines):
    lines.add(line("a"))
    started = live.start(
        "paced", lines.stream, NOOP_SINK, trigger=Trigger.every("2 seconds")
    )
    with running(started) as (query,):
        query.processAllAvailable()
        lines.add(line("b"))
        query.processAllAvailable()
    first, second = [
        datetime.fromisoformat(batch.timestamp) for batch in query.recentProgress[:2]
    ]
    assert (second - first).total_seconds() >= 2


def test_notifications_support_continuous_trigger(spark, live):
    payload = format_string('{"InvoiceNumber":"%d","TotalAmount":10}', "value")
    records_df = read_rate_stream(spark, 20).withColumns(
        {"partition_id": lit(0), "msg_offset": col("value"), "msg_value": payload}
    )
    sink = FormatSink("memory")
    trigger = Trigger.continuous("200 milliseconds")
    with running(
        live.start("instant", notifications(records_df), sink, trigger=trigger)
    ) as (query,):
        deadline = time.monotonic() + 60
        while spark.table("instant").isEmpty() and time.monotonic() < deadline:
            query.awaitTermination(0.2)
    published = collect_sorted_rows(spark.table("instant"), "key", "value")
    assert published[0] == ("0", '{"TotalAmount":10.0,"EarnedLoyaltyPoints":2.0}')


def test_start_all_stops_started_queries_on_failure(spark, live, lines):
    with pytest.raises(IllegalArgumentException, match="already active"):
        live.start_all(*[lambda: live.start("twin", lines.stream, NOOP_SINK)] * 2)
    assert not spark.streams.active


def test_await_any_termination_is_cancellable_and_raises_first_failure(live, lines):
    failing_df = lines.stream.filter(
        assert_true(col("line_text") != "bad", "bad line").isNull()
    )
    started = [
        live.start("sound", lines.stream, NOOP_SINK),
        live.start("failing", failing_df, NOOP_SINK),
    ]
    with running(started) as queries:
        stop_event = threading.Event()
        threading.Timer(0.3, stop_event.set).start()
        assert await_any_termination(queries, stop_event) is None
        lines.add(line("bad"))
        with pytest.raises(StreamingQueryException, match="bad line"):
            await_any_termination(queries)
