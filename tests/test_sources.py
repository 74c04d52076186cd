"""Test topic, line stream and landing folder sources."""

from unittest.mock import MagicMock, patch

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import make_feed_df, await_queries, make_message, collect_sorted_rows
from tillstream.sources.landing import ManagedLandingFolder
from tillstream.sources.lines import read_line_stream
from tillstream.sources.topics import (
    POSITION_COLUMNS,
    RECORD_SCHEMA,
    FolderTopic,
    get_latest_per_key,
    open_topic,
    decode_value,
)
from tillstream.streaming.sinks import BatchId, FileSink


def records(spark, *values: str):
    return spark.sql("SELECT 'k' AS key, explode(?) AS value", [list(values)])


def test_latest_record_per_key_is_unaffected_by_clock_rollback(spark, folder):
    topic = FolderTopic(folder / "topic")
    topic.write(records(spark, *"abcdef").repartition(3))
    with patch("time.time_ns", return_value=0):
        topic.write(records(spark, "last"))
    assert len(set(collect_sorted_rows(topic.read(), *POSITION_COLUMNS))) == 7
    assert collect_sorted_rows(get_latest_per_key(topic.read()), "msg_value") == [
        (b"last",)
    ]


@pytest.mark.parametrize(("idempotent", "copies"), [(True, 1), (False, 2)])
def test_retried_batch_is_duplicated_only_without_idempotence(
    spark, folder, idempotent, copies
):
    topic = FolderTopic(folder / "topic", idempotent)
    for _ in range(2):
        topic.write(records(spark, "a"), BatchId("producer", 0))
    assert topic.read().count() == copies


@pytest.mark.parametrize(("start", "expected"), [("earliest", "ab"), ("latest", "b")])
def test_starting_offsets_apply_only_on_first_start(
    spark, folder, run, start, expected
):
    topic = FolderTopic(folder / "topic")
    sink = FileSink(folder / "seen")
    for value in "ab":
        topic.write(records(spark, value))
        stream = topic.subscribe(run.home("consumer"), start).select(decode_value())
        await_queries(run.start("consumer", stream, sink))
    assert collect_sorted_rows(sink.read()) == [(value,) for value in expected]


def test_kafka_source_maps_url_to_options_and_returns_record_schema(spark, folder):
    # No broker is available, so mock the connector to return a synthetic record.
    mock_session = MagicMock()
    mock_load = mock_session.readStream.options.return_value.load
    mock_load.return_value = spark.sql(
        """SELECT X'01' AS key, X'02' AS value, 'invoices' AS topic, 3 AS partition, 4L AS offset,
            now() AS timestamp, 1 AS timestampType, NULL AS headers"""
    )
    topic = open_topic(
        mock_session, "kafka://one:9092,two:9092/invoices?kafka.security.protocol=SSL"
    )
    stream = topic.subscribe(folder, "earliest", maxOffsetsPerTrigger=10)

    mock_load.assert_called_once_with(format="kafka")
    assert mock_session.readStream.options.call_args.kwargs == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "kafka.security.protocol": "SSL",
        "subscribe": "invoices",
        "startingOffsets": "earliest",
        "includeHeaders": True,
        "maxOffsetsPerTrigger": 10,
    }
    assert stream.drop("headers").schema.simpleString() == RECORD_SCHEMA.simpleString()


def test_kafka_sink_passes_records_topic_and_options_to_connector(spark, folder):
    # No broker is available, so mock the writers and assert on their calls.
    topic = open_topic(spark, "kafka://one:9092/rewards?kafka.acks=all")
    options = {
        "kafka.bootstrap.servers": "one:9092",
        "kafka.acks": "all",
        "topic": "rewards",
    }
    mock_stream = MagicMock()
    writer = topic.attach(mock_stream, folder)
    mock_stream.writeStream.format.assert_called_once_with("kafka")
    mock_stream.writeStream.format().options.assert_called_once_with(**options)
    assert writer is mock_stream.writeStream.format().options()

    df = spark.sql(
        "FROM VALUES ('k', 'b', 3, 2), ('k', 'a', 3, 1) t(key, value, partition, n)"
    )
    with patch.object(DataFrameWriter, "save", autospec=True) as mock_save:
        topic.write_in_order(df, ["n"], BatchId("producer", 0))
    assert mock_save.call_args.kwargs == {"format": "kafka", "mode": "append"} | options
    assert mock_save.call_args.args[0]._df.collect() == [("k", "a", 3), ("k", "b", 3)]


def test_folder_topic_tracks_last_offset_per_partition(spark, folder):
    topic = FolderTopic(folder / "topic")
    assert topic.last_offsets() == {}
    for positions, expected in [
        ([(0, 5), (1, 9)], {0: 5, 1: 9}),
        ([(0, 7)], {0: 7, 1: 9}),
    ]:
        rows = [
            make_message("", partition_id=p, msg_offset=offset)
            for p, offset in positions
        ]
        topic.restore(make_feed_df(spark, "invoice_topic", rows))
        assert topic.last_offsets() == expected


def test_socket_url_returns_line_stream(spark):
    # Spark connects only when a query starts, so this dummy address is never used.
    lines_df = read_line_stream(spark, "socket://nowhere.invalid:9999")
    assert (lines_df.isStreaming, lines_df.columns) == (True, ["line_text"])


def test_landing_folder_preserves_file_names_and_lines(spark, folder):
    lines = [
        ("", "a"),
        ("007", ""),
        ("_hidden", "c\rd"),
        ("a b+/c=%41[*].json", "é"),
        ("😀", "e"),
    ]
    landing = ManagedLandingFolder(folder)
    landing.land(spark.createDataFrame(lines, ["file_name", "line_text"]))
    assert collect_sorted_rows(landing.read(), "file_name", "line_text") == lines
