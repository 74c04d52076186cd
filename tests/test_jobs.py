"""Tests for streaming jobs across batches: output timing, state eviction and checkpoint recovery.

Each ``await_queries`` call is a separate run from the same checkpoint. All invoices are synthetic.
"""

import json
import os
import time
from collections import Counter
from dataclasses import replace
from functools import partial
from pathlib import Path
from unittest.mock import patch

import pytest

from tests.avro_by_hand import encode_avro_item
from tests.support import (
    AppendableFeed,
    at,
    make_feed_df,
    await_queries,
    invoice,
    make_message,
    to_epoch_millis,
    collect_sorted_rows,
    count_state_rows,
    write_feeds,
)
from tillstream.functions.avro_codec import AvroSchema
from tillstream.jobs import (
    alerts,
    flatten,
    intake,
    payments,
    rewards,
    sales,
    summaries,
    versions,
    words,
)
from tillstream.jobs.capacity import Trial, load_test, search_max_rate
from tillstream.operators.corrections import daily_sales
from tillstream.operators.decode import decode_invoice
from tillstream.operators.joins import HotKeys
from tillstream.plans.notifications import continuous_notifications
from tillstream.schemas import INVOICE_SCHEMA
from tillstream.sources.feeds import read_feed_stream, read_feed
from tillstream.sources.landing import LandingFolder, ManagedLandingFolder
from tillstream.sources.topics import FolderTopic
from tillstream.storage.files import ManagedFolder, SharedPath
from tillstream.storage.tables import AppendTable, SnapshotTable, read_output
from tillstream.streaming.drills import failing_after_write, unable_to_save
from tillstream.streaming.runner import Trigger, running
from tillstream.streaming.sinks import BatchSink, MultiTableSink, FileSink

SCHEMA = AvroSchema.bundled()


@pytest.fixture
def invoices(folder):
    return AppendableFeed(folder, "invoices")


@pytest.fixture
def charges(folder):
    return AppendableFeed(folder, "payments")


@pytest.fixture
def records(folder):
    return AppendableFeed(folder, "item_topic")


@pytest.fixture
def table(folder):
    return AppendTable(folder / "output")


@pytest.fixture
def topic(folder):
    return FolderTopic(folder / "topic")


def item(card_no: str, total_value: float, **time_offset) -> dict:
    payload = encode_avro_item(
        CustomerType="PRIME", CustomerCardNo=card_no, TotalValue=total_value
    )
    return make_message(payload, at(**time_offset))


def payment(number: str, **time_offset) -> dict:
    timestamps = {"arrived_at": at(**time_offset), "paid_at": at(**time_offset)}
    return {
        "payment_id": int(number),
        "invoice_number": number,
        "outcome": "APPROVED",
    } | timestamps


def read_published(topic: FolderTopic, field: str) -> list[tuple]:
    messages = collect_sorted_rows(topic.read(), "msg_key", "msg_value")
    return sorted((key.decode(), json.loads(value)[field]) for key, value in messages)


def make_invoice_json(number: str, **fields) -> str:
    return json.dumps(
        {"InvoiceNumber": number, "InvoiceLineItems": [{"ItemQty": 1}]} | fields
    )


def test_rewards_truncate_points_per_item_and_publish_only_updated_cards(
    records, topic, run
):
    records.add(
        item("a", 19.0), item("a", 19.0), item("b", 10.0), make_message(b"\x04")
    )
    await_queries(rewards.start_rewards(records.stream, topic, SCHEMA, run))
    records.add(item("a", -9.0), item("a", 1e12))
    (resumed_query,) = await_queries(
        rewards.start_rewards(records.stream, topic, SCHEMA, run)
    )
    assert read_published(topic, "AggregatedRewards") == [("a", 5), ("a", 6), ("b", 2)]
    assert resumed_query.lastProgress.numInputRows == 2


def test_state_survives_failure_between_write_and_checkpoint(records, topic, run):
    records.add(item("a", 10.0))
    with failing_after_write(topic) as failing_sink:
        await_queries(rewards.start_rewards(records.stream, failing_sink, SCHEMA, run))
    records.add(item("a", 10.0))
    await_queries(rewards.start_rewards(records.stream, topic, SCHEMA, run))
    assert read_published(topic, "AggregatedRewards") == [("a", 2), ("a", 4)]


def test_milestone_is_emitted_once_despite_refunds_and_failure(records, topic, run):
    records.add(item("a", 5000.0), item("a", -5000.0))
    with failing_after_write(topic) as failing_sink:
        await_queries(
            rewards.start_milestones(records.stream, failing_sink, SCHEMA, run)
        )
    records.add(item("a", 5000.0, hours=1), item("a", 10000.0, hours=2))
    await_queries(rewards.start_milestones(records.stream, topic, SCHEMA, run))
    assert read_published(topic, "level") == [("a", 1), ("a", 3)]


def test_any_later_record_expires_idle_balance(records, table, run):
    records.add(
        item("idle", 5.0), item("live", 5.0, days=3), make_message(None, at(days=8))
    )
    (query,) = await_queries(rewards.start_expiry(records.stream, table, SCHEMA, run))
    assert collect_sorted_rows(table.read(), "CustomerCardNo") == [("idle",)]
    assert collect_sorted_rows(rewards.read_active_balances(run), "CustomerCardNo") == [
        ("live",)
    ]
    assert count_state_rows(query) == 1


def test_opening_balances_are_loaded_only_once(spark, folder):
    rewards_df = make_feed_df(
        spark, "reward_topic", [make_message({"AggregatedRewards": 7}, msg_key=b"a")]
    )
    for _ in range(2):
        rewards.load_opening_balances(rewards_df, rewards.period_table(folder))
    assert collect_sorted_rows(
        read_output(folder), "CustomerCardNo", "AggregatedRewards"
    ) == [("a", 7)]


def test_file_flatten_reads_one_file_per_batch_and_keeps_unmanaged_files(folder, run):
    input_dir = (folder / "inbox").mkdirs()
    items_table = AppendTable(folder / "items", "json")

    def run_flatten():
        columns = ["InvoiceNumber", "Undeclared"]
        return await_queries(
            flatten.start_file_flatten(
                LandingFolder(input_dir), items_table, run, columns=columns
            )
        )

    wrong_case_fields = {"invoicelineitems": [{"ItemCode": "x"}]}
    for number in "12":
        (input_dir / number).write_text(
            make_invoice_json(number, Undeclared=0.5, **wrong_case_fields)
        )
    (first_query,) = run_flatten()
    (input_dir / "3").write_text(make_invoice_json("3", Undeclared="now text"))
    os.utime(str(input_dir / "3"), (1e9, 1e9))
    run_flatten()
    assert [progress.numInputRows for progress in first_query.recentProgress] == [1, 1]
    assert collect_sorted_rows(items_table.read()) == [
        ("1", 0.5),
        ("2", 0.5),
        ("3", None),
    ]
    assert input_dir.names() == ["1", "2", "3"]


def test_managed_file_is_deleted_only_after_ledger_commit(spark, folder, table, run):
    landing = ManagedLandingFolder(folder)
    ledger = intake.ledger_table(folder / "ledger")
    lines = [("a", make_invoice_json("1")), ("b", "{}"), ("c", "cut")]
    landing.land(spark.createDataFrame(lines, ["file_name", "line_text"]))
    (landing.path / "put-here-by-somebody-else").write_text("")

    def count_remaining_files() -> int:
        return len(list(Path(str(landing.path)).rglob("part-*")))

    with failing_after_write(table) as failing_sink:
        await_queries(intake.start_ledger(landing, ledger, failing_sink, run))
    assert count_remaining_files() == 3
    await_queries(intake.start_ledger(landing, ledger, table, run))
    assert (
        count_remaining_files() == 0
        and (landing.path / "put-here-by-somebody-else").exists()
    )
    assert collect_sorted_rows(ledger.read(), "file_name", "line_count") == [
        ("a", 1),
        ("b", 1),
        ("c", 1),
    ]
    assert collect_sorted_rows(table.read()) == [("c", "cut")]


def test_batch_is_not_duplicated_when_it_fails_after_source_cleanup(
    spark, folder, table, run
):
    landing = ManagedLandingFolder(folder)
    live_run = replace(run, trigger=Trigger.back_to_back())

    def land_file(file_name: str) -> None:
        lines = [(file_name, make_invoice_json(file_name))]
        landing.land(spark.createDataFrame(lines, ["file_name", "line_text"]))

    with running(flatten.start_file_flatten(landing, table, live_run)) as (query,):
        with unable_to_save(query, run.checkpoint / "file-flatten"):
            land_file("1")
    assert landing.read().isEmpty()
    land_file("2")
    await_queries(flatten.start_file_flatten(landing, table, run))
    assert (
        collect_sorted_rows(table.read(), "InvoiceNumber") == [("1",), ("2",)]
        and landing.read().isEmpty()
    )


def test_landing_service_reads_each_line_once_and_deletes_files_without_items(
    spark, folder, table, run
):
    # Synthetic input: a duplicate line, a truncated line, an empty line and a null line.
    lines = [("a b+%41", make_invoice_json("1"))] * 2 + [
        ("cut", '{"Inv'),
        ("", ""),
        ("null", None),
    ]
    landing = ManagedLandingFolder(folder)
    landing.land(spark.createDataFrame(lines, ["file_name", "line_text"]))
    (query,) = await_queries(flatten.start_landing_service(landing, table, run))
    assert sum(progress.numInputRows for progress in query.recentProgress) == len(lines)
    assert (
        collect_sorted_rows(table.read(), "file_name") == [("a b+%41",)] * 2
        and landing.read().isEmpty()
    )


def test_landing_service_cleans_up_batch_written_before_failure(
    spark, folder, table, run
):
    landing = ManagedLandingFolder(folder)
    landing.land(
        spark.createDataFrame(
            [("a", make_invoice_json("1"))], ["file_name", "line_text"]
        )
    )
    with failing_after_write(table) as failing_sink:
        await_queries(flatten.start_landing_service(landing, failing_sink, run))
    assert landing.read().count() == 1
    await_queries(flatten.start_landing_service(landing, table, run))
    assert (
        collect_sorted_rows(table.read(), "file_name") == [("a",)]
        and landing.read().isEmpty()
    )


def test_file_sink_writes_retried_batch_once(folder, records, run):
    sink = FileSink(folder / "items", "json")
    live_run = replace(run, trigger=Trigger.back_to_back())
    checkpoint = run.checkpoint / flatten.TOPIC_FLATTEN
    with running(flatten.start_topic_flatten(records.stream, sink, live_run)) as (
        query,
    ):
        with pytest.raises(RuntimeError, match="no batch"), unable_to_save(
            query, checkpoint
        ):
            pass
        with unable_to_save(query, checkpoint):
            records.add(make_message(make_invoice_json("1")))
    assert sink.read().count() == 1 and not (checkpoint / "commits/0").exists()
    await_queries(flatten.start_topic_flatten(records.stream, sink, run))
    assert sink.read().count() == 1 and (checkpoint / "commits/0").exists()


def test_compaction_rewrites_only_partitions_with_new_files_and_preserves_rows(
    folder, records, run
):
    items_table = flatten.daily_item_table(folder / "items")

    def load_days(*days: int | None) -> None:
        created_times = [
            None if day is None else to_epoch_millis(at(days=day)) for day in days
        ]
        records.add(
            *[
                make_message(make_invoice_json("1", CreatedTime=millis))
                for millis in created_times
            ]
        )
        await_queries(flatten.start_daily_flatten(records.stream, items_table, run))

    def list_files(sale_date: str = "*") -> set[Path]:
        return set(
            Path(str(items_table.path)).glob(
                f"commit=*/sale_date={sale_date}/*.parquet"
            )
        )

    for _ in range(2):
        load_days(0, 1, None)
    rows_before = collect_sorted_rows(items_table.read())
    small_files = list_files()
    with patch.object(ManagedFolder, "publish_as", side_effect=OSError), pytest.raises(
        OSError
    ):
        flatten.compact_items(items_table)
    assert (collect_sorted_rows(items_table.read()), list_files()) == (
        rows_before,
        small_files,
    )
    for _ in range(2):
        flatten.compact_items(items_table)
    assert (
        collect_sorted_rows(items_table.read()),
        len(list_files()),
        items_table.head().number,
    ) == (rows_before, 3, 3)

    untouched_files = list_files("2025-03-04")
    load_days(*[0] * 7)
    flatten.compact_items(flatten.daily_item_table(items_table.path), rows_per_file=4)
    row_counts = collect_sorted_rows(
        read_output(items_table.path)
        .selectExpr("input_file_name() f")
        .groupBy("f")
        .count()
    )
    assert (
        sum(count for _, count in row_counts) == 13
        and max(count for _, count in row_counts) <= 4
    )
    assert list_files("2025-03-04") == untouched_files


def test_offsets_survive_restart_and_retried_batch_is_logged_once(
    folder, records, table, run
):
    offset_log = AppendTable(folder / "log")
    live_run = replace(run, trigger=Trigger.back_to_back())
    start_job = partial(
        flatten.start_watched_flatten,
        records.stream,
        table,
        offset_log,
        lambda: {0: 9, 1: 4},
    )
    with running(start_job(live_run)) as (query,):
        with unable_to_save(query, run.checkpoint / "watched-flatten"):
            records.add(
                make_message(make_invoice_json("1"), msg_offset=2),
                make_message(None, msg_offset=5),
            )
    records.add(make_message(None, at(days=1), partition_id=1, msg_offset=4))
    await_queries(start_job(run))
    assert [row[1:] for row in collect_sorted_rows(offset_log.read())] == [
        (0, 2, 2, 5, 5, 4),
        (1, 0, None, None, None, None),
        (0, 0, None, None, 5, 4),
        (1, 1, 4, 4, 4, 0),
    ]
    assert table.read().count() == 1


def test_rekey_preserves_partition_and_order_per_card_across_restart(
    records, topic, run
):
    for num_partitions, minutes in [(4, [2, 1]), (7, [4, 3])]:
        payloads = [
            {"CustomerCardNo": card, "n": n} for n in minutes for card in "abcde"
        ]
        records.add(
            *[make_message(value, at(minutes=value["n"])) for value in payloads]
        )
        await_queries(intake.start_rekey(records.stream, topic, run, num_partitions))
    assert len(set(collect_sorted_rows(topic.read(), "msg_key", "partition_id"))) == 5
    card_messages = sorted(
        collect_sorted_rows(
            topic.read().filter("msg_key = 'a'"), "msg_offset", "msg_value"
        )
    )
    assert [json.loads(value)["n"] for _, value in card_messages] == [1, 2, 3, 4]


def test_rewards_state_migrates_once_and_old_checkpoint_stays_usable(
    folder, records, topic, run
):
    records.add(item("a", 10.0), item("b", 10.0))
    start_job = partial(rewards.start_rewards, records.stream, topic, SCHEMA)
    await_queries(start_job(run))
    migrated_run = replace(run, checkpoint=folder / "moved", parallelism=5)
    for _ in range(2):
        records.add(item("a", 5.0))
        (query,) = await_queries(start_job(migrated_run, moved_from=run.checkpoint))
    assert read_published(topic, "AggregatedRewards") == [
        ("a", 2),
        ("a", 3),
        ("a", 4),
        ("b", 2),
    ]
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 5

    await_queries(
        rewards.start_rewards(
            records.stream, FolderTopic(folder / "other"), SCHEMA, run
        )
    )
    for checkpoint in (run.checkpoint, migrated_run.checkpoint):
        assert collect_sorted_rows(rewards.read_reward_totals(checkpoint)) == [
            ("a", 20.0, 4),
            ("b", 10.0, 2),
        ]
    with pytest.raises(ValueError, match="in use"):
        start_job(run, moved_from=migrated_run.checkpoint)


def test_duplicate_invoice_after_restart_earns_no_rewards(records, topic, run):
    customer_fields = {"CustomerType": "PRIME", "CustomerCardNo": "a"}
    invoice_fields = customer_fields | {"InvoiceLineItems": [{"TotalValue": 9}]}
    for numbers in ("11", "12"):
        records.add(
            *[
                make_message(make_invoice_json(number, **invoice_fields))
                for number in numbers
            ]
        )
        await_queries(rewards.start_deduplicated_rewards(records.stream, topic, run))
    assert read_published(topic, "TotalPurchase") == [("a", 9), ("a", 18)]


def test_union_resumes_each_feed_from_its_own_offset(folder, table, run):
    feeds = [
        AppendableFeed(folder, name)
        for name in ("invoice_topic", "item_topic", "item_csv_topic")
    ]
    payloads = [
        make_invoice_json("json"),
        encode_avro_item(InvoiceNumber="avro"),
        "csv" + "," * 14,
    ]
    for feed_indices in ([0, 1], [1, 2]):
        for index in feed_indices:
            feeds[index].add(make_message(payloads[index]))
        await_queries(
            flatten.start_item_union(
                *[feed.stream for feed in feeds], table, SCHEMA, run
            )
        )
    assert collect_sorted_rows(table.read(), "InvoiceNumber") == [
        ("avro",),
        ("avro",),
        ("csv",),
        ("json",),
    ]


def test_router_delivers_each_record_once_when_one_route_fails(folder, records, run):
    topics = {route: FolderTopic(folder / route) for route in intake.ROUTES}
    records.add(
        make_message({"CustomerType": "PRIME", "DeliveryType": "HOME-DELIVERY"}),
        make_message("cut"),
    )
    with failing_after_write(topics["loyalty"]) as failing_sink:
        await_queries(
            intake.start_router(records.stream, topics | {"loyalty": failing_sink}, run)
        )
    records.add(make_message({}))
    await_queries(intake.start_router(records.stream, topics, run))
    assert [topic.read().count() for topic in topics.values()] == [1, 1, 1, 1]


def test_leaderboard_totals_survive_restart(folder, invoices, run):
    leaderboard = SnapshotTable(folder / "board")
    for stores in ("aab", "bb"):
        invoices.add(*[invoice(store_id=store) for store in stores])
        await_queries(sales.start_leaderboard(invoices.stream, leaderboard, run))
    assert collect_sorted_rows(leaderboard.read(), "store_id", "place", "share") == [
        ("a", 2, 0.4),
        ("b", 1, 0.6),
    ]


def test_frequent_word_counts_survive_restart(folder, run):
    lines = AppendableFeed(folder, "text_lines")
    output_table = SnapshotTable(folder / "words")
    for text in ("a a b", "a c"):
        lines.add({"received_at": at(), "line_text": text})
        await_queries(words.start_frequent_words(lines.stream, output_table, run))
    assert [row[:2] for row in collect_sorted_rows(output_table.read())] == [
        ("a", 3),
        ("b", 1),
        ("c", 1),
    ]


def test_global_reduce_yields_one_row_across_restart(folder, invoices, run):
    def multiply_amounts(a, b):
        return {
            "total_amount": a["total_amount"].to_numpy() * b["total_amount"].to_numpy()
        }

    amounts_df = invoices.stream.select("total_amount")
    result_table = SnapshotTable(folder / "product")
    for amounts in ([2.0, 3.0, 5.0], [], [7.0]):
        invoices.add(*[invoice(total_amount=amount) for amount in amounts])
        await_queries(
            summaries.start_whole_fold(amounts_df, multiply_amounts, result_table, run)
        )
    assert collect_sorted_rows(result_table.read()) == [(210.0,)]


def test_scheduled_load_terminates_and_partitions_items_by_sale_date(
    folder, invoices, run
):
    items_table = flatten.item_table(folder / "items")
    invoices.add(invoice(at(days=1), arrived_at=at(days=9), line_items=[None]))
    for _ in range(2):
        await_queries(
            flatten.start_item_load(
                invoices.stream, items_table, replace(run, trigger=None)
            )
        )
    assert items_table.path.names("sale_date=*") == ["sale_date=2025-03-04"]
    assert read_output(items_table.path).count() == 1


def test_quarantine_preserves_raw_bytes_after_failure(folder, records, table, run):
    valid_json = make_invoice_json("1", CreatedTime=1, TotalAmount=2)
    records.add(
        make_message(valid_json),
        make_message(b"\xff\x00"),
        make_message(make_invoice_json("2")),
    )
    rejects_table = AppendTable(folder / "rejects")
    with failing_after_write(table) as failing_sink:
        await_queries(
            intake.start_quarantine(records.stream, failing_sink, rejects_table, run)
        )
    await_queries(intake.start_quarantine(records.stream, table, rejects_table, run))
    assert collect_sorted_rows(table.read(), "InvoiceNumber") == [("1",)]
    quarantined = dict(
        collect_sorted_rows(rejects_table.read(), "verdict", "msg_value")
    )
    assert quarantined == {
        "not_object": b"\xff\x00",
        "no_time": make_invoice_json("2").encode(),
    }


def test_dedup_emits_first_delivery_once_when_batch_is_retried(
    folder, invoices, table, run
):
    invoices.add(*[invoice(arrival_id=n, invoice_number="a") for n in (2, 1, 3)])
    with failing_after_write(AppendTable(folder / "lost")) as failing_sink:
        await_queries(versions.start_dedup(invoices.stream, failing_sink, run))
    invoices.add(invoice(arrival_id=4, invoice_number="a"), invoice(arrival_id=5))
    await_queries(versions.start_dedup(invoices.stream, table, run))
    assert collect_sorted_rows(table.read(), "arrival_id") == [(1,), (5,)]


def test_dropped_duplicate_resets_one_hour_dedup_ttl(invoices, table, run):
    for minutes, numbers in [(0, "ab"), (60, "a"), (120, "a"), (181, "a")]:
        invoices.add(*[invoice(at(minutes=minutes), invoice_number=n) for n in numbers])
        await_queries(versions.start_horizon_dedup(invoices.stream, table, run))
    deduplicated = collect_sorted_rows(table.read(), "invoice_number", "arrived_at")
    assert deduplicated == [("a", at()), ("a", at(minutes=181)), ("b", at())]
    assert collect_sorted_rows(
        read_output(run.home("horizon-dedup") / "recent"), "invoice_number"
    ) == [("a",)]


def test_correction_retracts_large_amount_without_precision_loss(folder, invoices, run):
    booked_table = versions.booked_sales_table(folder / "booked")
    original_sales = [("a", "S1", 9e10), ("b", "S1", 0.1), ("c", "S2", 5.0)]
    invoices.add(
        *[
            invoice(invoice_number=n, store_id=s, total_amount=a)
            for n, s, a in original_sales
        ]
    )
    await_queries(versions.start_corrected_sales(invoices.stream, booked_table, run))
    invoices.add(*[invoice(at(hours=1), invoice_number=n, store_id="S3") for n in "ac"])
    with failing_after_write(booked_table) as failing_sink:
        await_queries(
            versions.start_corrected_sales(invoices.stream, failing_sink, run)
        )
    await_queries(versions.start_corrected_sales(invoices.stream, booked_table, run))
    totals = collect_sorted_rows(
        daily_sales(booked_table.read()), "store_id", "invoice_count", "revenue"
    )
    assert totals == [("S1", 1, 0.1), ("S3", 2, None)]


@pytest.mark.parametrize("cut", [2, 3])
def test_corrected_totals_are_independent_of_batch_boundaries(
    folder, invoices, run, cut
):
    booked_table = versions.booked_sales_table(folder / "booked")
    rows = [
        invoice(invoice_number=n, total_amount=a)
        for n, a in zip("aba", (1e30, 2e15, 1.0))
    ]
    for batch in (rows[:cut], rows[cut:]):
        invoices.add(*batch)
        await_queries(
            versions.start_corrected_sales(invoices.stream, booked_table, run)
        )
    assert collect_sorted_rows(daily_sales(booked_table.read()), "revenue") == [
        (2000000000000001.0,)
    ]


def test_window_accepts_row_at_max_lateness_then_evicts_state(invoices, table, run):
    arrival_time = at(hours=2, minutes=15, milliseconds=-1)
    invoices.add(
        invoice(),
        invoice(at(hours=2, minutes=20, milliseconds=-1), arrived_at=arrival_time),
    )
    await_queries(sales.start_store_windows(invoices.stream, table, run))
    assert table.read().isEmpty()
    invoices.add(
        invoice(at(minutes=15, milliseconds=-1), arrived_at=arrival_time),
        invoice(at(hours=3)),
    )
    (query,) = await_queries(sales.start_store_windows(invoices.stream, table, run))
    assert collect_sorted_rows(table.read(), "window_start", "invoice_count") == [
        (at(), 2)
    ]
    assert count_state_rows(query) == 2


def test_out_of_order_invoice_merges_two_sessions(invoices, table, run):
    invoices.add(*[invoice(at(minutes=m), customer_card_no="a") for m in (0, 60)])
    await_queries(sales.start_card_sessions(invoices.stream, table, run))
    late_invoice = invoice(at(minutes=30), arrived_at=at(hours=2), customer_card_no="a")
    invoices.add(late_invoice, invoice(at(hours=9), customer_card_no="b"))
    (query,) = await_queries(sales.start_card_sessions(invoices.stream, table, run))
    assert collect_sorted_rows(table.read(), "session_end", "invoice_count") == [
        (at(minutes=90), 3)
    ]
    assert count_state_rows(query) == 1


def test_closed_hourly_window_stays_closed_after_restart(invoices, table, run):
    invoices.add(invoice(), invoice(at(hours=3)))
    await_queries(sales.start_closed_hours(invoices.stream, table, run))
    invoices.add(*[invoice(at(hours=h), arrived_at=at(hours=6)) for h in (0, 3, 6)])
    await_queries(sales.start_closed_hours(invoices.stream, table, run))
    assert collect_sorted_rows(table.read(), "hour_start", "invoice_count") == [
        (at(), 1),
        (at(hours=3), 2),
    ]


def test_backlog_drops_late_rows_and_dates_each_window_by_its_closing_batch(
    spark, invoices, table, run
):
    for day, hours in enumerate([(0, 3), (0, 3, 24), (3,)]):
        invoices.add(
            *[invoice(at(hours=h), arrived_at=at(days=day, hours=4)) for h in hours]
        )
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", False)
    backlog_df = read_feed_stream(
        SharedPath(session, invoices.path), "invoices", maxFilesPerTrigger=1
    )
    for file in Path(str(invoices.path)).iterdir():
        os.utime(file, (1e9, 1e9 + int(file.stem)))
    await_queries(sales.start_closed_hours(backlog_df, table, run))
    assert collect_sorted_rows(
        table.read(), "hour_start", "closed_on", "invoice_count"
    ) == [
        (at(), at().date(), 1),
        (at(hours=3), at(days=1).date(), 2),
    ]


def test_merging_late_invoices_is_idempotent(folder, invoices, table, run):
    totals_table = sales.live_totals_table(folder / "totals")
    rejects_table = AppendTable(folder / "aside")
    invoices.add(invoice(), invoice(arrived_at=at(days=1)), invoice(created_time=None))
    await_queries(
        sales.start_live_totals(
            invoices.stream, totals_table, table, rejects_table, run
        )
    )
    for _ in range(2):
        sales.merge_late_invoices(table, totals_table)
    assert collect_sorted_rows(
        sales.merged_totals(totals_table), "timely_invoices", "late_invoices"
    ) == [(1, 1)]
    assert rejects_table.read().count() == 1


def test_payment_joins_to_invoice_after_restart(invoices, charges, table, run):
    charges.add(payment("1"))
    await_queries(payments.start_pairing(invoices.stream, charges.stream, table, run))
    invoices.add(invoice(at(days=30), invoice_number="1"))
    await_queries(payments.start_pairing(invoices.stream, charges.stream, table, run))
    assert collect_sorted_rows(table.read(), "invoice_number") == [("1",)]


def test_time_bounded_join_evicts_state_on_both_sides(invoices, charges, table, run):
    state_sizes = []
    streams = (invoices.stream, charges.stream)
    hot_keys = HotKeys(left=["1", "2"], lanes=3)
    for number, day in [("1", 0), ("2", 1)]:
        invoices.add(invoice(at(days=day), invoice_number=number))
        charges.add(payment(number, days=day), payment(number, days=day))
        (query,) = await_queries(
            payments.start_matching(*streams, table, run, hot_keys)
        )
        state_sizes.append(count_state_rows(query))
    assert collect_sorted_rows(table.read(), "invoice_number") == [("1",), ("2",)]
    assert state_sizes[0] == state_sizes[1]


def test_invoice_is_reported_unpaid_only_after_payment_stream_catches_up(
    invoices, charges, table, run
):
    def make_card_invoice(number: str, **time_offset) -> dict:
        return invoice(at(**time_offset), invoice_number=number, payment_method="CARD")

    invoices.add(
        make_card_invoice("1"), make_card_invoice("2"), make_card_invoice("3", hours=9)
    )
    await_queries(
        payments.start_unmatched_report(invoices.stream, charges.stream, table, run)
    )
    assert table.read().isEmpty()
    invoices.add(
        invoice(at(hours=9), payment_method="CASH"), make_card_invoice("3", hours=9)
    )
    charges.add(payment("1", minutes=15), payment("3", hours=9))
    (query,) = await_queries(
        payments.start_unmatched_report(invoices.stream, charges.stream, table, run)
    )
    assert collect_sorted_rows(table.read(), "side", "invoice_number") == [
        ("invoice", "2")
    ]
    # Only the three rows for invoice 3 remain in state, each in its own hour and the previous one.
    assert count_state_rows(query) == 6


def test_decline_rate_window_is_finalized_after_restart(invoices, charges, table, run):
    declined_payment = payment("1", minutes=70) | {
        "payment_id": 9,
        "outcome": "DECLINED",
    }
    for sale_minute, attempts in [
        (59, [payment("1", minutes=59)]),
        (600, [declined_payment, payment("2", hours=10)]),
    ]:
        invoices.add(invoice(at(minutes=sale_minute), invoice_number="1"))
        charges.add(*attempts)
        await_queries(
            payments.start_decline_rates(invoices.stream, charges.stream, table, run)
        )
    assert collect_sorted_rows(table.read(), "hour_start", "attempts", "declined") == [
        (at(), 2, 1)
    ]


def test_card_reuse_alert_counts_match_arriving_two_hours_late(invoices, table, run):
    def make_sale(store: str, minutes: int, delay_minutes: int = 0) -> dict:
        timestamps = {
            "sold": at(minutes=minutes),
            "arrived_at": at(minutes=minutes + delay_minutes),
        }
        return invoice(**timestamps, store_id=store, customer_card_no="a")

    for batch in (
        [make_sale("S", 65), make_sale("S", 180, -5)],
        [make_sale("T", 55, 120)],
        [make_sale("S", 600)],
    ):
        invoices.add(*batch)
        (query,) = await_queries(
            alerts.start_card_reuse_alerts(invoices.stream, table, run)
        )
    assert collect_sorted_rows(table.read(), "event_time", "partners") == [
        (at(minutes=65), 1)
    ]
    assert count_state_rows(query) == 1


def test_inactive_till_is_reported_before_it_resumes(folder, invoices, run):
    inactivity_table = alerts.silence_table(folder / "silences")

    def run_with_sales(*till_hours: tuple[str, int]) -> list[tuple]:
        invoices.add(
            *[invoice(at(hours=h), store_id="S", pos_id=till) for till, h in till_hours]
        )
        await_queries(alerts.start_till_watch(invoices.stream, inactivity_table, run))
        return collect_sorted_rows(
            inactivity_table.read().filter("pos_id = 'quiet'"),
            "silent_since",
            "resumed_at",
        )

    assert run_with_sales(("quiet", 0), ("busy", 5)) == [(at(), None)]
    assert run_with_sales(("quiet", 6), ("busy", 9)) == [(at(), at(hours=6))]


def test_only_anomalous_amounts_are_published(
    spark, folder, invoices, table, topic, run
):
    baseline_table = SnapshotTable(folder / "usual")
    history = [invoice(total_amount=amount) for amount in (90.0, 110.0)]
    alerts.learn_usual_amounts(make_feed_df(spark, "invoices", history), baseline_table)
    invoices.add(
        *[invoice(store_id="S", total_amount=amount) for amount in (100.0, 900.0, -5.0)]
    )
    await_queries(
        alerts.start_amount_scoring(invoices.stream, baseline_table, table, topic, run)
    )
    assert collect_sorted_rows(table.read(), "total_amount", "unusual") == [
        (100.0, False),
        (900.0, True),
    ]
    assert read_published(topic, "total_amount") == [("S", 900.0)]


def test_load_test_replays_topic_at_target_rate_and_fails_slow_job(spark, workspace):
    topic_df = make_feed_df(
        spark, "invoice_topic", [make_message("{}", msg_offset=n) for n in range(10)]
    )
    offset_counts = Counter()

    def process_batch(batch_df, batch_id) -> None:
        offsets = collect_sorted_rows(batch_df, "msg_offset")
        if len(offsets) > 100:
            time.sleep(6)
        elif batch_id:
            offset_counts.update(offsets)

    sink = MultiTableSink(process_batch, last=BatchSink())
    trials_df = load_test(
        topic_df, workspace, [15, 200], seconds=2, max_delay=7, job=lambda _: sink
    )
    assert collect_sorted_rows(trials_df, "offered_per_second", "sustained") == [
        (15, True),
        (200, False),
    ]
    assert offset_counts == {(n,): 3 for n in range(10)}


@pytest.mark.parametrize("capacity", [0, 1, 70, 1000, 5_000_000])
def test_max_rate_search_brackets_capacity_within_factor_of_two(capacity):
    trials = list(
        search_max_rate(lambda rate: Trial(rate, 0, 0, 0, 0, rate <= capacity), 1000)
    )
    max_sustained_rate = max(
        (t.offered_per_second for t in trials if t.sustained), default=0
    )
    min_failed_rate = min(t.offered_per_second for t in trials if not t.sustained)
    assert (
        max_sustained_rate
        <= capacity
        < min_failed_rate
        <= max(2 * max_sustained_rate, 1)
    )


def test_notifications_have_low_latency_with_small_batches(spark, stored_feeds):
    delays = collect_sorted_rows(
        continuous_notifications(spark, stored_feeds), "delay_seconds"
    )
    assert len(delays) == read_feed(spark, stored_feeds, "invoice_topic").count()
    # The latency target is one second; the extra margin allows for a busy test machine.
    assert (0,) < min(delays) and max(delays) < (5,)


def test_notifications_cover_large_topic_without_one_batch_per_block(spark, tmp_path):
    offsets = range(36 * spark.sparkContext.defaultParallelism)
    messages = [make_message({"InvoiceNumber": f"n{n}"}, msg_offset=n) for n in offsets]
    overrides = {"_APPENDED_PER_CORE": 1, "_MAX_DELAY_SECONDS": 600}
    with patch.multiple("tillstream.plans.notifications", **overrides):
        notifications_df = continuous_notifications(
            spark, write_feeds(tmp_path, invoice_topic=messages)
        )
    rows = sorted(
        collect_sorted_rows(notifications_df, "msg_offset", "key", "delay_seconds")
    )
    assert [row[:2] for row in rows] == [(n, f"n{n}") for n in offsets]
    assert len({delay for *_, delay in rows}) == 8


def test_malformed_avro_is_quarantined_with_raw_bytes(spark, folder, records, run):
    items_table = intake.decoded_table(folder / "items")
    records.add(item("a", 1.0), make_message(b"\x04\xff", msg_offset=-1))
    await_queries(intake.start_avro_decoder(records.stream, items_table, SCHEMA, run))
    valid_df, malformed_df = (
        spark.read.parquet(f"{items_table.path}/broken={flag}")
        for flag in ("false", "true")
    )
    assert collect_sorted_rows(valid_df, "CustomerCardNo", "msg_value") == [("a", None)]
    assert collect_sorted_rows(malformed_df, "msg_offset", "msg_value") == [
        (-1, b"\x04\xff")
    ]


def test_upsert_keeps_latest_version_and_counts_retried_batch_once(
    folder, invoices, table, run
):
    current_table = versions.version_table(folder / "current")
    invoices.add(
        invoice(at(hours=1), invoice_number="a", store_id="new"),
        invoice(store_id="none"),
    )
    with failing_after_write(current_table) as failing_sink:
        await_queries(
            versions.start_invoice_upsert(invoices.stream, failing_sink, table, run)
        )
    invoices.add(invoice(arrived_at=at(days=1), invoice_number="a", store_id="old"))
    await_queries(
        versions.start_invoice_upsert(invoices.stream, current_table, table, run)
    )
    assert collect_sorted_rows(
        current_table.read().select("current.store_id", "deliveries")
    ) == [("new", 2)]
    assert collect_sorted_rows(table.read(), "store_id") == [("none",)]


def test_published_invoices_round_trip_exactly(spark, awkward_feeds, topic):
    stored_df = read_feed(spark, awkward_feeds, "invoices")
    flatten.publish_invoices(stored_df, topic)
    decoded_df = decode_invoice(topic.read()).select(INVOICE_SCHEMA.names)
    assert collect_sorted_rows(decoded_df) == collect_sorted_rows(
        stored_df.drop("arrival_id", "arrived_at")
    )
