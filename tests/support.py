"""Test helpers for building small feeds and comparing results."""

import itertools
import json
import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tillstream.sources.feeds import SCHEMAS, read_feed_stream
from tillstream.sources.replay import MIN_BATCHES_KEY
from tillstream.storage.files import SharedPath
from tillstream.streaming.runner import running

MONDAY = datetime(2025, 3, 3)

# Tests run many short queries, for which the optimising JIT compiler only adds overhead.
FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)

_serial = itertools.count(1)


def at(**offset) -> datetime:
    """Return the naive UTC timestamp at the given offset from midnight on ``MONDAY``."""
    return MONDAY + timedelta(**offset)


def to_epoch_millis(timestamp: datetime) -> int:
    return (timestamp - datetime(1970, 1, 1)) // timedelta(milliseconds=1)


def invoice(sold: datetime = MONDAY, **columns) -> dict:
    """Build a row of the typed invoice feed. Its arrival time defaults to the sale time."""
    return {
        "arrival_id": next(_serial),
        "arrived_at": sold,
        "created_time": to_epoch_millis(sold),
    } | columns


def make_message(value, appended_at: datetime = MONDAY, **columns) -> dict:
    """Build a topic record, serialising dicts as JSON and encoding strings as UTF-8."""
    value = json.dumps(value) if isinstance(value, dict) else value
    return {
        "partition_id": 0,
        "msg_offset": next(_serial),
        "appended_at": appended_at,
        "timestamp_type": 1,
        "topic": "test",
        "msg_value": value.encode() if isinstance(value, str) else value,
    } | columns


def make_feed_table(name: str, rows) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[name]))


def make_feed_df(spark, name: str, rows) -> DataFrame:
    return spark.createDataFrame(make_feed_table(name, rows))


def evaluate_expression(spark, values: list, data_type: str, expression) -> list:
    """Apply ``expression`` to each value of the given SQL type and return the results in order."""
    df = spark.createDataFrame(
        [(value,) for value in values], f"value {data_type}"
    ).coalesce(1)
    return df.select(expression(df.value)).toArrow().column(0).to_pylist()


def write_feeds(folder: Path, **feeds) -> str:
    """Write every feed as a Parquet file; feeds that are not provided are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_feed_table(name, feeds.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


class AppendableFeed:
    """A feed that a test can append rows to between job runs."""

    def __init__(self, parent: SharedPath, name: str):
        self.name = name
        self.path = (parent / name).mkdirs()
        self.stream = read_feed_stream(self.path, name)

    def add(self, *rows: dict) -> None:
        pq.write_table(
            make_feed_table(self.name, rows), f"{self.path}/{next(_serial)}.parquet"
        )


def await_queries(started_queries) -> list:
    """Wait for a job's streaming queries to terminate on their own."""
    with running(started_queries) as queries:
        for query in queries:
            assert query.awaitTermination(120)
    return queries


def count_state_rows(query) -> int:
    """Return the number of rows in a query's state store after its last micro-batch."""
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


def batched_session(spark, min_batches: int):
    """Create a new session in which replays split feeds into at least ``min_batches`` batches."""
    session = spark.newSession()
    session.conf.set(MIN_BATCHES_KEY, min_batches)
    return session


@contextmanager
def side_by_side(work: Callable, cases: Iterable) -> Iterator[dict[object, Future]]:
    """Run ``work`` on each case in a thread pool, since one small job leaves most cores idle."""
    with ThreadPoolExecutor(6) as pool:
        yield {case: pool.submit(work, case) for case in cases}
        pool.shutdown(cancel_futures=True)


def get_selected_cases(request) -> list:
    """Return the distinct ``case`` values of the module's selected tests that use the fixture."""
    module_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    dependent_tests = [
        test for test in module_tests if request.fixturename in test.fixturenames
    ]
    return list(dict.fromkeys(test.callspec.params["case"] for test in dependent_tests))


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples of Python values, with timestamps as naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(columns) if columns else table
    return sorted((_normalise_value(row) for row in table.to_pylist()), key=_sort_key)


def query_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over a directory of Parquet tables."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: pa.Table | list[tuple]
) -> None:
    """Assert that rows are equal, ignoring order and floating-point rounding errors."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    if isinstance(expected, pa.Table):
        assert actual.column_names == expected.column_names
        expected = collect_sorted_rows(expected)
    actual_rows = collect_sorted_rows(actual)
    expected_rows = sorted(expected, key=_sort_key)
    mismatches = [
        pair
        for pair in itertools.zip_longest(actual_rows, expected_rows)
        if not _is_close(*pair)
    ]
    assert (len(actual_rows), mismatches[:2]) == (len(expected_rows), [])


def _normalise_value(value):
    if isinstance(value, dict | list):
        return tuple(
            map(_normalise_value, value.values() if isinstance(value, dict) else value)
        )
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row: tuple):
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [
        value if isinstance(value, float) else -math.inf for value in row
    ]


def _is_close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b
