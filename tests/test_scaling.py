"""Test the query plan and data distribution properties needed to scale to large inputs."""

import itertools
import re
from collections import Counter
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import array, col, lit, spark_partition_id, struct, when

from tests.avro_by_hand import encode_avro_item
from tests.support import (
    AppendableFeed,
    assert_rows_equal,
    at,
    make_feed_df,
    await_queries,
    invoice,
    make_message,
    collect_sorted_rows,
    write_feeds,
)
from tillstream.functions.avro_codec import AvroSchema
from tillstream.jobs import rewards, sales, versions
from tillstream.operators import items, loyalty, windows
from tillstream.operators.baskets import count_item_pairs
from tillstream.operators.flatten import topic_items
from tillstream.operators.functional import flat_map_rows
from tillstream.operators.joins import HotKeys, find_hot_keys, join_streams, lookup
from tillstream.operators.payments import find_hot_invoice_numbers
from tillstream.operators.ranking import with_row_number
from tillstream.operators.skew import apply_bloom_filter, salted_join
from tillstream.plans import catalogue
from tillstream.schemas import STRING, record
from tillstream.sources.feeds import read_feed
from tillstream.sources.replay import Replay, assign_quantile_buckets
from tillstream.sources.topics import FolderTopic
from tillstream.storage.tables import AppendTable
from tillstream.storage.workspace import Workspace
from tillstream.streaming.combine import pre_aggregate
from tillstream.streaming.runner import configured
from tillstream.streaming.sinks import (
    BatchSink,
    MultiTableSink,
    make_cached_transform_sink,
)

NO_BROADCAST = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def plan(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share one hot key."""
    key = when(col("id") % 3 == 0, "hot").otherwise(col("id").cast("string"))
    return spark.range(0, 30_000, 1, 4).withColumn("key", key)


def max_partition_fraction(df) -> float:
    sizes = [
        size
        for _, size in collect_sorted_rows(df.groupBy(spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


def test_flatten_parses_once_prunes_columns_and_avoids_shuffle(
    spark, empty_feeds, plan
):
    flattened_df = topic_items(
        read_feed(spark, empty_feeds, "invoice_topic"), ["StoreID", "ItemQty"]
    )
    plan_text = plan(flattened_df.filter("StoreID = 'S'"))
    assert sum("from_json" in line for line in plan_text.splitlines()) == 1
    assert "ReadSchema: struct<msg_value:binary>" in plan_text
    assert not re.search("ItemDescription|Exchange|Python", plan_text)


def test_avro_decode_udf_is_evaluated_once(spark, empty_feeds, plan):
    plan_text = plan(catalogue()["reassemble_invoices"](spark, empty_feeds))
    assert plan_text.count("decode_avro(") == 1


def test_scans_prune_unused_nested_fields(spark, empty_feeds, plan):
    invoices_df = read_feed(spark, empty_feeds, "invoices")
    stores_df = flat_map_rows(
        invoices_df, lambda row: array(struct(row.store_id)), record(id=STRING)
    )
    for df in (
        windows.card_sessions(invoices_df),
        items.select_item_quantities(invoices_df),
        stores_df,
    ):
        (read_schema,) = re.findall("ReadSchema: .*", plan(df))
        assert not re.search("item_description|address", read_schema)


def test_best_sellers_applies_partial_top_n_before_shuffle(spark, empty_feeds, plan):
    quantities_df = items.select_item_quantities(
        read_feed(spark, empty_feeds, "invoices")
    )
    assert "row_number(), 5, Partial" in plan(
        items.best_sellers(items.aggregate_daily_quantities(quantities_df))
    )


@pytest.mark.parametrize(
    "name",
    [
        "topic_offset_audit",
        "payment_settlement",
        "reconcile_files_with_topic",
        "schema_drift_report",
    ],
)
def test_reports_avoid_cross_joins_and_single_partition_stages(
    spark, empty_feeds, plan, name
):
    plan_text = plan(catalogue()[name](spark, empty_feeds))
    assert not re.search("Cartesian|NestedLoop|SinglePartition", plan_text)


def test_lookup_above_broadcast_limit_skips_broadcast_and_salts_hot_key(
    spark, skewed, plan
):
    dim_df = spark.sql("SELECT * FROM VALUES ('hot', 'Hot'), ('1', 'One') t(key, name)")
    with configured(spark, NO_BROADCAST):
        broadcast_df = lookup(skewed, dim_df, "key")
        shuffled_df = lookup(skewed, dim_df, "key", broadcast_limit=1)
        assert "BroadcastHashJoin" in plan(broadcast_df) and "Broadcast" not in plan(
            shuffled_df
        )
        assert max_partition_fraction(shuffled_df) < 0.2
        assert_rows_equal(shuffled_df, broadcast_df.toArrow())


def test_hot_join_key_is_detected_and_salted_without_changing_result(spark, skewed):
    right_df = spark.sql(
        "SELECT * FROM VALUES ('hot', 1), ('hot', 2), ('1', 3), (NULL, 4) t(key, n)"
    )
    detected = find_hot_keys(skewed, right_df, "key")
    assert (detected.left, detected.right) == (["hot"], [])
    with configured(spark, NO_BROADCAST):
        for hot_keys in (detected, HotKeys(["hot"], ["hot"], lanes=8)):
            joined_df = join_streams(skewed, right_df, "key", hot_keys)
            assert max_partition_fraction(joined_df) < 0.4
            assert_rows_equal(joined_df, skewed.join(right_df, "key").toArrow())


def test_interval_join_salts_only_invoice_numbers_hot_within_one_hour(spark):
    invoices = [invoice(at(hours=n), invoice_number="spread") for n in range(200)]
    invoices += [invoice(invoice_number="crowded") for _ in range(200)]
    payment = {"payment_id": 1, "invoice_number": "crowded", "outcome": "APPROVED"}
    payments = [payment | {"arrived_at": at(), "paid_at": at()}] * 200
    feeds = make_feed_df(spark, "invoices", invoices), make_feed_df(
        spark, "payments", payments
    )
    hot_keys = find_hot_invoice_numbers(*feeds)
    assert (hot_keys.left, hot_keys.right) == (["crowded"], [])


def test_salting_distributes_exact_duplicates(spark):
    duplicates_df = spark.range(0, 3200, 1, 32).select(lit("hot").alias("key"))
    right_df = spark.createDataFrame([("hot",)], ["key"])
    with configured(spark, NO_BROADCAST):
        joined_df = join_streams(duplicates_df, right_df, "key", HotKeys(left=["hot"]))
        assert (joined_df.count(), max_partition_fraction(joined_df) < 0.4) == (
            3200,
            True,
        )


def test_hot_card_is_chunked_even_with_identical_timestamps(
    spark, workspace, folder, run
):
    hot_card_df = spark.range(7999, -1, -1, 1).selectExpr(
        "'hot' AS CustomerCardNo",
        "timestamp_seconds(0) AS appended_at",
        "0 AS partition_id",
        "id AS msg_offset",
        "'1' AS InvoiceNumber",
        "1L AS points",
    )
    with configured(spark, NO_BROADCAST):
        running_points_df = workspace.stage(loyalty.compute_running_points(hot_card_df))
    assert max(
        collect_sorted_rows(running_points_df.groupBy("stretch").count(), "count")
    ) < (2000,)

    # An earlier batch left the card at 500 points, after a peak of 2000.
    prior_batch_sql = (
        "SELECT 'hot' CustomerCardNo, 0L batch, 0L stretch, 500L gain, 2000L best_gain"
    )
    summaries_df = loyalty.summarize_chunks(running_points_df).withColumn(
        "batch", lit(1)
    )
    summaries_df = summaries_df.unionByName(
        spark.sql(prior_batch_sql), allowMissingColumns=True
    )
    summary_table = AppendTable(folder / "outlines")
    milestone_table = AppendTable(folder / "reached")
    summary_table.write(summaries_df)
    balances_df = loyalty.with_opening_balances(
        summary_table.read_stream(summaries_df.schema)
    )
    await_queries(
        run.start(
            "carry",
            balances_df,
            make_cached_transform_sink(loyalty.milestones, milestone_table),
        )
    )
    expected = [(n, 1000 * n - 501) for n in range(3, 9)]
    assert (
        collect_sorted_rows(milestone_table.read(), "level", "msg_offset") == expected
    )
    state_df = spark.read.load(str(run.checkpoint / "carry"), "statestore")
    assert collect_sorted_rows(state_df.select("key.*", "value.groupState.*")) == [
        ("hot", 8500, 8500)
    ]


def test_pre_aggregate_emits_one_hot_key_row_per_partition(skewed):
    aggregated_df = pre_aggregate(skewed, id="max").filter("key = 'hot'")
    assert sorted(collect_sorted_rows(aggregated_df, "id")) == [
        (7497,),
        (14997,),
        (22497,),
        (29997,),
    ]


def test_row_numbers_are_contiguous_across_partitions(spark, skewed, workspace):
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        numbered_df = with_row_number(skewed.repartition(5), ["id"], workspace)
        assert numbered_df.filter("row_no = id").count() == 30_000


@pytest.mark.parametrize("keys", [[], [None, None, "", "a", "a", "b"]])
def test_numbered_rows_avoid_shuffle_join_and_survive_workspace_cleanup(
    spark, plan, keys
):
    df = spark.createDataFrame([(key,) for key in reversed(keys)], "key string")
    with configured(spark, NO_BROADCAST):
        with Workspace(spark) as workspace:
            df = with_row_number(df, ["key"], workspace, keep=True)
        assert not re.search("SortMergeJoin|ShuffledHashJoin", plan(df))
        assert_rows_equal(df, list(zip(keys, itertools.count())))


def test_per_card_positions_use_one_aggregation_regardless_of_skew(
    spark, tmp_path, plan
):
    # Synthetic data: a hot card, a card seen once, an empty card, and truncated and null values.
    messages = [
        make_message({"CustomerCardNo": card})
        for card in [*["busy"] * 200, "once", "", None]
    ]
    messages += [make_message('{"CustomerCardNo": "busy"'), make_message(None)]
    messages += [make_message({"CustomerCardNo": "copied"})] * 2
    rekeyed_df = catalogue()["rekey_invoice_topic"](
        spark, write_feeds(tmp_path, invoice_topic=messages)
    )
    expected = [("busy", position) for position in range(1, 201)] + [(None, None)] * 3
    expected += [("once", 1), ("", 1), ("copied", 1), ("copied", 2)]
    assert Counter((row.key, row.key_place) for row in rekeyed_df.collect()) == Counter(
        expected
    )
    final_plan, _ = plan(rekeyed_df).split("== Initial Plan ==")
    # One scan for the range partition sizes, plus one each for cards, keyed and null-key records.
    assert (final_plan.count("Window"), final_plan.count("Scan parquet")) == (1, 1 + 3)


def test_landing_reports_read_each_item_commit_once(spark, tmp_path, plan):
    # Synthetic data: duplicate, truncated and null lines, plus empty and null file names.
    two_items = '{"InvoiceLineItems": [{}, null]}'
    early_files = [
        ("a", two_items),
        ("a", two_items),
        ("cut", two_items[:9]),
        (None, two_items),
    ]
    late_files = [("", two_items), ("null", None)]
    lines = [
        {"file_name": name, "line_no": 1, "landed_at": at(days=day), "line_text": text}
        for day, files in [(0, early_files), (9, late_files)]
        for name, text in files
    ]
    data_dir = write_feeds(tmp_path, invoice_files=lines)
    with patch.object(
        Replay, "keep", autospec=True, side_effect=Workspace.keep
    ) as mock_keep:
        reports_df = catalogue()["landing_folder_service"](spark, data_dir)
    processed_files = [("a", False, 4), ("cut", False, 0), (None, False, 0)]
    expected = [(run_no, *file) for run_no in (1, 2, 3) for file in processed_files]
    expected += [
        (2, "", True, 0),
        (2, "null", True, 0),
        (3, "", False, 2),
        (3, "null", False, 0),
    ]
    assert_rows_equal(reports_df, expected)
    first_plan, second_plan, third_plan = (
        plan(call.args[1]) for call in mock_keep.call_args_list
    )
    assert "Scan json" in first_plan and "Scan json" not in second_plan
    assert re.search(r"PartitionFilters: .*\(commit#\w+ > 1\)", third_plan)


def test_chunking_large_baskets_preserves_pair_counts(spark):
    item_lists = ["abcdefgh", "ach", "bh", "c"]
    baskets_df = spark.createDataFrame(
        [(list(codes),) for codes in item_lists], ["items"]
    )
    pair_counts = Counter(
        pair for codes in item_lists for pair in itertools.combinations(codes, 2)
    )
    assert_rows_equal(
        count_item_pairs(baskets_df, piece=3),
        [(*pair, n) for pair, n in pair_counts.items()],
    )


def test_quantile_buckets_stay_balanced_with_outlier_timestamp(spark):
    df = spark.range(6000).select(when(col("id") == 0, -(10**15)).otherwise(col("id")))
    df = df.toDF("time")
    sizes = collect_sorted_rows(
        df.groupBy(assign_quantile_buckets(df, col("time"), 100)).count(), "count"
    )
    assert len(sizes) == 100 and max(sizes) <= (62,)


@pytest.mark.parametrize("stateful", [False, True])
def test_micro_batches_enable_aqe_for_skewed_joins(folder, run, plan, stateful):
    plans = []
    feed = AppendableFeed(folder, "invoices")
    feed.add(invoice())
    stores_df = feed.stream.select("store_id")
    stores_df = stores_df.groupBy("store_id").count() if stateful else stores_df

    def record_plan(batch_df, batch_id):
        plans.append(plan(batch_df.distinct()))
        batch_df.collect()

    await_queries(
        run.start(
            "probe", stores_df, MultiTableSink(record_plan, last=BatchSink()), "update"
        )
    )
    assert "AdaptiveSparkPlan" in plans[0]


def test_salted_join_distributes_hot_key_and_matches_plain_join(spark, skewed):
    right_df = spark.sql(
        "FROM VALUES ('hot', 1), ('hot', 2), ('1', 3), (NULL, 4) t(key, n)"
    )
    with configured(spark, NO_BROADCAST):
        for how in ("inner", "left", "semi"):
            joined_df = salted_join(skewed, right_df, "key", "id", how)
            assert max_partition_fraction(joined_df) < 0.51
            assert_rows_equal(joined_df, skewed.join(right_df, "key", how).toArrow())


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(skewed):
    matched_ids = set(
        collect_sorted_rows(
            apply_bloom_filter(skewed, skewed.filter("id % 10 = 1"), ["id"]), "id"
        )
    )
    assert (
        matched_ids >= {(n,) for n in range(1, 30_000, 10)} and len(matched_ids) < 3010
    )


@pytest.mark.parametrize(
    ("job", "output"),
    [
        (versions.start_corrected_sales, versions.booked_sales_table),
        (sales.start_best_sellers, sales.best_seller_table),
    ],
)
def test_batch_reads_only_affected_date_partitions(folder, run, job, output):
    feed = AppendableFeed(folder, "invoices")
    table = output(folder / "output")
    invoice_fields = {"line_items": [{"item_code": "a", "item_qty": 1}]}
    feed.add(
        *[
            invoice(at(days=day), invoice_number=str(day), **invoice_fields)
            for day in range(20)
        ]
    )
    await_queries(job(feed.stream, table, run))
    # Corrupt the files in all other date partitions so that reading any of them would fail.
    files = list(Path(str(run.checkpoint)).glob("*/job/*/*/sale_date=*/*.parquet"))
    for file in (file for file in files if file.parent.name != "sale_date=2025-03-03"):
        file.write_text("not Parquet")
    feed.add(invoice(invoice_number="new", **invoice_fields))
    await_queries(job(feed.stream, table, run))
    assert len(files) == table.read().count() == 20
    assert 2 in min(collect_sorted_rows(table.read()))


@pytest.mark.parametrize("name", ["start_deduplicated_rewards", "start_milestones"])
def test_batch_updates_state_only_for_affected_cards(folder, run, name):
    def make_purchase(card_no: int, invoice_no: int) -> dict:
        header = {
            "InvoiceNumber": str(invoice_no),
            "CustomerType": "PRIME",
            "CustomerCardNo": str(card_no),
        }
        if name == "start_milestones":
            return make_message(encode_avro_item(**header, TotalValue=5.0))
        return make_message(header | {"InvoiceLineItems": [{"TotalValue": 5}]})

    feed = AppendableFeed(folder, "item_topic")
    topic = FolderTopic(folder / "topic")
    schema_args = [AvroSchema.bundled()] if name == "start_milestones" else []
    for purchases in (
        [make_purchase(card, card) for card in range(200)],
        [make_purchase(7, 1000)],
    ):
        feed.add(*purchases)
        _, query = await_queries(
            getattr(rewards, name)(feed.stream, topic, *schema_args, run)
        )
    (state,) = query.lastProgress.stateOperators
    assert (state.numRowsTotal, state.numRowsUpdated) == (200, 1)
