"""Tests for producing to a topic while a streaming job consumes it. All invoices are synthetic."""

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from tests.support import make_feed_df, make_message, collect_sorted_rows
from tillstream.sources.arrivals import MAX_BLOCKS, BlockProducer, RateController
from tillstream.sources.topics import RECORD_SCHEMA
from tillstream.storage.files import ManagedFolder
from tillstream.storage.tables import AppendTable, read_output
from tillstream.streaming.runner import Run, running
from tillstream.streaming.sinks import BatchId


def paced(latency_fn, num_appends: int = 60) -> list[int]:
    """Return the block count per append, given latency ``latency_fn(blocks)`` and a 1 s limit."""
    controller, sizes = RateController(1.0), []
    for _ in range(num_appends):
        sizes.append(controller.blocks)
        controller.answered_in(latency_fn(controller.blocks))
    return sizes


def write_completed_files(folder, df) -> ManagedFolder:
    output_dir = ManagedFolder(folder, "files")
    df.write.parquet(str(output_dir), mode="append")
    return output_dir


def test_append_size_starts_small_and_is_capped():
    sizes = paced(lambda blocks: 0.1)
    assert sizes[:3] == [1, 2, 3] and max(sizes) == MAX_BLOCKS


def test_append_size_stops_growing_before_latency_exceeds_limit():
    sizes = paced(lambda blocks: 0.3 + 0.07 * blocks)
    assert min(sizes[10:]) > 1 and 0.3 + 0.07 * max(sizes) < 1


def test_append_size_grows_when_fixed_overhead_exceeds_latency_limit():
    assert paced(lambda blocks: 2 + 0.01 * blocks)[-1] == MAX_BLOCKS


def test_records_arrive_unchanged_in_order_and_expire_after_processing(
    spark, folder, workspace
):
    records_df = make_feed_df(
        spark, "invoice_topic", [make_message(f"{n}", msg_offset=n) for n in range(30)]
    )
    blocks_df = records_df.withColumn(
        "block", floor(col("msg_offset") / 2)
    ).repartition(3)
    producer = BlockProducer(blocks_df, workspace)
    sink = AppendTable(folder / "seen")
    config = Run(folder)
    stream = producer.topic.subscribe(config.home("copy"))
    with running(config.start("copy", stream, producer.expiring(sink))) as (query,):
        latencies = list(producer.feed(query, RateController(max_delay=600)))
    assert [block for block, _ in latencies] == list(range(15))
    assert collect_sorted_rows(
        sink.read(), *RECORD_SCHEMA.names
    ) == collect_sorted_rows(records_df)
    by_commit = spark.read.parquet(str(sink.path)).groupBy("commit")
    offset_ranges_df = by_commit.agg(F.min("msg_offset"), F.max("msg_offset"))
    assert collect_sorted_rows(offset_ranges_df) == [
        (1, 0, 1),
        (2, 2, 5),
        (3, 6, 11),
        (4, 12, 19),
        (5, 20, 29),
    ]
    assert producer.topic.path.names() == ["commit=0000000005"]


def test_adopt_commits_existing_files_and_preserves_idempotent_writes(spark, folder):
    table = AppendTable(folder / "table")
    batch_id = BatchId("writer", 0)
    df = spark.range(1, 3)
    table.write(spark.range(1), batch_id)
    table.adopt(write_completed_files(folder, df), df.schema)
    table.write(spark.range(1), batch_id)
    assert collect_sorted_rows(read_output(table.path)) == [(0,), (1,), (2,)]


def test_adopt_fails_cleanly_on_commit_conflict(spark, folder):
    table = AppendTable(folder / "table")
    df = spark.range(1, 3)
    stale_head = table.head()
    AppendTable(table.path).write(spark.range(1))
    with patch.object(table, "head", return_value=stale_head), pytest.raises(
        RuntimeError
    ):
        table.adopt(write_completed_files(folder, df), df.schema)
    assert collect_sorted_rows(table.read()) == [(0,)]
