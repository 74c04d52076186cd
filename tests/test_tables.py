"""Test tables and folders for atomic, exactly-once writes and cleanup of only their own files."""

from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from tests.support import collect_sorted_rows
from tillstream.storage.tables import (
    MERGE_LATEST,
    MERGE_SUM,
    AppendTable,
    KeyedTable,
    SnapshotTable,
    read_output,
)
from tillstream.storage.workspace import Workspace, get_shared_root
from tillstream.streaming.sinks import BatchId


def values(spark, values_sql: str):
    return spark.sql(f"SELECT * FROM VALUES {values_sql}").coalesce(1)


def test_batch_writes_are_idempotent_per_writer(spark, folder):
    for writer, batch_no in [("a", 0), ("a", 0), ("b", 0), ("a", 1), ("a", 0)]:
        AppendTable(folder).write(
            values(spark, f"('{writer}', {batch_no})"), BatchId(writer, batch_no)
        )
    assert collect_sorted_rows(read_output(folder)) == [("a", 0), ("a", 1), ("b", 0)]


def test_failed_write_commits_nothing(spark, folder):
    table = AppendTable(folder)
    table.write(spark.range(1))
    failing_df = spark.range(0, 4, 1, 4).filter(assert_true(col("id") < 3).isNull())
    with pytest.raises(PySparkException):
        table.write(failing_df, BatchId("a", 0))
    assert collect_sorted_rows(table.read()) == [(0,)]
    assert not table.holds(BatchId("a", 0))


def test_concurrent_writers_commit_all_batches(spark, folder):
    with ThreadPoolExecutor(3) as pool:
        list(
            pool.map(
                lambda n: AppendTable(folder).write(values(spark, f"({n})")), range(3)
            )
        )
    assert collect_sorted_rows(read_output(folder)) == [(0,), (1,), (2,)]


def test_reader_snapshot_is_isolated_from_overwrite(spark, folder):
    table = SnapshotTable(folder, partition_by=["day"])
    table.write(values(spark, "(1, 'a'), (2, 'b') t(day, text)"))
    snapshot_df = table.read()
    table.write(values(spark, "(2, 'c'), (NULL, 'd') t(day, text)"))
    assert collect_sorted_rows(snapshot_df) == [(1, "a"), (2, "b")]
    assert collect_sorted_rows(read_output(folder)) == [(2, "c"), (None, "d")]


def test_cleanup_removes_only_superseded_commits_from_same_run(spark, folder):
    SnapshotTable(folder).write(values(spark, "(0)"))
    table = SnapshotTable(folder)
    table.retention_seconds = 0
    for n in (1, 2):
        table.write(values(spark, f"({n})"))
    assert folder.names() == ["commit=0000000001", "commit=0000000003"]


def test_keyed_table_applies_merge_rules_across_compactions(spark, folder):
    table = KeyedTable(folder, ["key"], {"total": MERGE_SUM, "last": MERGE_LATEST})
    table.retention_seconds = 0
    for n in range(1, 11):
        last = n if n < 10 else "NULL"
        values_sql = f"(NULL, 1L, {n}), ('{n % 2}', {n}L, {last}) t(key, total, last)"
        table.write(values(spark, values_sql))
    assert collect_sorted_rows(read_output(folder)) == [
        ("0", 30, None),
        ("1", 25, 9),
        (None, 10, 10),
    ]
    assert collect_sorted_rows(table.lookup(values(spark, "(NULL), ('9') t(key)"))) == [
        (None, 10, 10)
    ]
    assert len(folder.names()) == 3


def test_rejects_write_to_table_of_different_type(spark, folder):
    AppendTable(folder).write(values(spark, "(1)"))
    with pytest.raises(ValueError, match="holds another table"):
        SnapshotTable(folder).write(values(spark, "(2)"))


def test_tuned_workspace_inherits_config_without_changing_session(spark):
    session = spark.newSession()
    time_zone_key = "spark.sql.session.timeZone"
    session.conf.set(time_zone_key, "Europe/Lisbon")
    with Workspace(session) as workspace:
        tuned_conf = workspace.tuned({"spark.sql.shuffle.partitions": 3}).spark.conf
    assert (
        tuned_conf.get(time_zone_key),
        tuned_conf.get("spark.sql.shuffle.partitions"),
    ) == ("Europe/Lisbon", "3")
    assert session.conf.get("spark.sql.shuffle.partitions") == "8"


def test_reading_missing_output_raises_file_not_found(folder):
    with pytest.raises(FileNotFoundError, match="nothing has been written"):
        read_output(folder / "missing")


def test_control_file_is_write_once(folder):
    assert [(folder / "choice").remember(lambda: n) for n in (1, 2)] == [1, 1]
    with pytest.raises(FileExistsError):
        (folder / "choice").write_json(3)


def test_workspace_uses_shared_root_and_retains_only_outputs(spark):
    with Workspace(spark) as workspace:
        output_df = workspace.keep(workspace.stage(values(spark, "(1)")))
    assert str(workspace.root).startswith(spark.conf.get("spark.checkpoint.dir"))
    assert not workspace.scratch.exists()
    assert collect_sorted_rows(output_df) == [(1,)]


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=context, conf={}))
