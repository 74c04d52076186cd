"""Test operators that apply user-defined Python functions."""

import math
import random
from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.functions import pandas_udf, product

from tests.support import (
    AppendableFeed,
    assert_rows_equal,
    make_feed_df,
    await_queries,
    invoice,
    collect_sorted_rows,
)
from tillstream.functions.cooccurrence import count_together
from tillstream.functions.pairwise import fold_batches
from tillstream.operators.functional import fold_by_key, map_rows, reduce_rows
from tillstream.schemas import STRING, record
from tillstream.storage.tables import SnapshotTable
from tillstream.streaming.sinks import FileSink


def test_map_rows_applies_pandas_udf_to_streaming_and_batch_inputs(spark, folder, run):
    @pandas_udf("backwards string")
    def reverse_store_id(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"backwards": pdf["store_id"].str[::-1]})

    def apply_udf(invoices_df):
        return map_rows(
            invoices_df.select("store_id"), reverse_store_id, record(backwards=STRING)
        )

    rows = [invoice(store_id="abc"), invoice()]
    source_feed = AppendableFeed(folder, "invoices")
    sink = FileSink(folder / "output")
    source_feed.add(*rows)
    await_queries(run.start("mapped", apply_udf(source_feed.stream), sink))
    assert collect_sorted_rows(sink.read()) == [("cba",), (None,)]
    assert collect_sorted_rows(apply_udf(make_feed_df(spark, "invoices", rows))) == [
        ("cba",),
        (None,),
    ]


def test_reduce_rows_preserves_state_across_restart(folder, run):
    source_feed = AppendableFeed(folder, "invoices")
    summary_table = SnapshotTable(folder / "summary")
    for amount in (3.0, 4.0):
        source_feed.add(invoice(total_amount=amount), invoice())
        product_df = reduce_rows(
            source_feed.stream, {"product": product("total_amount")}
        )
        await_queries(run.start("product", product_df, summary_table, "complete"))
    assert collect_sorted_rows(summary_table.read()) == [(12.0,)]


def test_fold_by_key_matches_sequential_fold(spark):
    def combine(a, b):
        return {
            "step": np.gcd(a["step"], b["step"]),
            "rows": pc.add(a["rows"], b["rows"]),
        }

    rng = random.Random(4)
    groups = defaultdict(list)
    rows = []
    for _ in range(30_000):
        number = rng.choice([2**60, 2**60 + 1, None, len(rows)])
        key = rng.choice(["hot", "hot", "", None]), number
        groups[key].append(6 * rng.randrange(1, 50))
        rows.append(
            {"step": groups[key][-1], "name": key[0], "rows": 1, "number": key[1]}
        )
    df = spark.createDataFrame(pa.Table.from_pylist(rows)).repartition(2)
    folded_df = fold_by_key(df, ["name", "number"], combine)
    expected = [(*key, math.gcd(*steps), len(steps)) for key, steps in groups.items()]
    assert_rows_equal(folded_df.select("name", "number", "step", "rows"), expected)


def test_sorted_batches_fold_to_one_row_per_key_with_minimal_buffer():
    def add(a, b):
        return {"n": pc.add(a["n"], b["n"])}

    keys = [key for key in range(1, 20) for _ in range(key)]
    batches = pa.table({"key": keys, "n": [1] * len(keys)}).to_batches(7)
    folded = pa.Table.from_batches(fold_batches(batches, ["key"], add, room=1))
    assert folded.to_pydict() == {"key": [*range(1, 20)], "n": [*range(1, 20)]}


def test_partial_pair_counts_sum_correctly_when_buffer_limit_is_exceeded():
    basket_batches = pa.table(
        {"items": [["a", "b", "c"], ["b", "c"], ["a", "c", "d"]]}
    ).to_batches(2)
    partial_counts = pa.Table.from_batches(
        count_together(basket_batches, leading=3, buffer_cells=2)
    )
    total_counts = collect_sorted_rows(
        partial_counts.group_by(["first", "second"]).aggregate([("together", "sum")])
    )
    assert {a + b: n for a, b, n in total_counts} == {
        "ab": 1,
        "ac": 2,
        "ad": 1,
        "bc": 2,
        "cd": 1,
    }
