"""End-to-end CLI tests using synthetic invoices."""

import inspect
import json
import os
import signal
import threading

import pytest

from tests.support import (
    AppendableFeed,
    query_duckdb,
    assert_rows_equal,
    at,
    invoice,
    make_message,
    collect_sorted_rows,
)
from tillstream.cli.commands import COMMANDS
from tillstream.cli.main import main
from tillstream.plans import catalogue
from tillstream.sources.topics import get_latest_per_key
from tillstream.storage.tables import read_output

RUN_ONCE_OPTIONS = {"trigger": "once", "parallelism": 2}


def command(*words: object, **options: object) -> int:
    flags = [f"--{name.replace('_', '-')}={value}" for name, value in options.items()]
    return main([*map(str, words), *flags])


def make_member_invoice(*line_totals: float) -> dict:
    items = [{"total_value": line_total} for line_total in line_totals]
    member_fields = {"customer_type": "PRIME", "customer_card_no": "007"}
    return invoice(
        invoice_number="1",
        total_amount=sum(line_totals),
        line_items=items,
        **member_fields,
    )


@pytest.fixture
def invoice_topic(folder):
    source_feed = AppendableFeed(folder / "stored", "invoices")
    source_feed.add(make_member_invoice(19.0, 24.0))
    assert (
        command("publish-invoices", source=source_feed.path, output=folder / "invoices")
        == 0
    )
    return folder / "invoices"


@pytest.mark.parametrize("name", COMMANDS)
def test_command_has_help_and_options_for_required_job_parameters(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        command(name, "--help")
    assert ("--checkpoint" in capsys.readouterr().out) == COMMANDS[name].is_streaming
    parameters = inspect.signature(COMMANDS[name].job).parameters.values()
    job_params = [
        param for param in parameters if param.name not in ("run", "workspace")
    ]
    required_params = [param for param in job_params if param.default is param.empty]
    assert len(required_params) <= len(COMMANDS[name].options) <= len(job_params)


def test_list_prints_all_catalogue_plans(capsys):
    assert command("list") == 0
    assert set(catalogue()) <= set(capsys.readouterr().out.splitlines())


def test_show_prints_topic_payloads_as_text(invoice_topic, capsys):
    assert command("show", invoice_topic) == 0
    assert '{"InvoiceNumber":"1"' in capsys.readouterr().out


def test_reward_chain_resumes_from_checkpoint(folder, invoice_topic):
    topics = {
        "source": invoice_topic,
        "items": folder / "items",
        "output": folder / "rewards",
    }
    assert (
        command(
            "reward-chain", checkpoint=folder / "state", **topics, **RUN_ONCE_OPTIONS
        )
        == 0
    )
    command("publish-invoices", source=folder / "stored/invoices", output=invoice_topic)
    assert (
        command(
            "reward-chain", checkpoint=folder / "state", **topics, **RUN_ONCE_OPTIONS
        )
        == 0
    )

    balances_df = get_latest_per_key(read_output(topics["output"]))
    ((card_no, value),) = collect_sorted_rows(balances_df, "msg_key", "msg_value")
    assert (card_no, json.loads(value)) == (
        b"007",
        {"TotalPurchase": 86, "AggregatedRewards": 14},
    )
    assert read_output(topics["items"]).count() == 4


@pytest.mark.parametrize("name", ["notify-and-flatten", "notify-and-flatten-shared"])
def test_topic_fans_out_to_two_outputs(folder, invoice_topic, name):
    outputs = {"output": folder / "notifications", "items": folder / "items"}
    assert (
        command(
            name,
            source=invoice_topic,
            checkpoint=folder / "state",
            **outputs,
            **RUN_ONCE_OPTIONS,
        )
        == 0
    )
    ((value,),) = collect_sorted_rows(read_output(outputs["output"]), "msg_value")
    assert list(json.loads(value).values()) == ["1", "007", 43, 43 * 0.2]
    assert collect_sorted_rows(read_output(outputs["items"]), "TotalValue") == [
        (19.0,),
        (24.0,),
    ]


def test_query_failure_logs_name_and_stops_other_query(spark, folder, caplog):
    # Write a deliberately corrupt Parquet file.
    (folder / "topic.parquet").write_text("not Parquet")
    paths = {"source": folder / "topic.parquet", "checkpoint": folder / "state"}
    assert (
        command("notify-and-flatten", output="console", items="console", **paths) == 1
    )
    assert "notify has failed" in caplog.text or "flatten has failed" in caplog.text
    assert not spark.streams.active


def test_sigterm_stops_long_running_job(spark, folder, caplog):
    def send_sigterm_when_running():
        while "running decode-invoices" not in caplog.text and not finished.wait(0.1):
            pass
        if not finished.is_set():
            os.kill(os.getpid(), signal.SIGTERM)

    finished = threading.Event()
    threading.Thread(target=send_sigterm_when_running).start()
    paths = {
        "source": folder / "topic",
        "output": folder / "rows",
        "checkpoint": folder / "state",
    }
    try:
        assert command("decode-invoices", **paths) == 0
    finally:
        finished.set()
    assert not spark.streams.active


def test_word_counts_accumulate_across_runs_and_appear_in_show(folder, capsys):
    paths = {
        "source": folder / "text",
        "output": folder / "counts",
        "checkpoint": folder / "state",
    }
    for file_name, text in [("first", "a  b a\n"), ("second", "A\tb a\n")]:
        (paths["source"].mkdirs() / file_name).write_text(text)
        assert command("word-count", **paths, **RUN_ONCE_OPTIONS) == 0
    assert dict(collect_sorted_rows(read_output(paths["output"]))) == {
        "a": 3,
        "b": 1,
        "": 1,
        "A\tb": 1,
    }
    assert command("show", paths["output"]) == 0
    assert "|   a|    3|" in capsys.readouterr().out


def test_console_sink_prints_all_counts_per_batch(spark, folder):
    ((folder / "text").mkdirs() / "lines").write_text("b a b\n")
    java = spark._jvm.java
    captured_output = spark._jvm.java.io.ByteArrayOutputStream()
    # The query prints from a JVM thread that inherits this thread's Scala Console output stream.
    console = getattr(getattr(spark._jvm.scala, "Console$"), "MODULE$")
    original_out = console.out()
    console.setOutDirect(java.io.PrintStream(captured_output, True))
    try:
        paths = {"source": folder / "text", "checkpoint": folder / "state"}
        assert command("word-count", output="console", **paths, **RUN_ONCE_OPTIONS) == 0
    finally:
        console.setOutDirect(original_out)
    lines = captured_output.toString().replace(" ", "").splitlines()
    assert {"Batch:0", "|word|count|", "|a|1|", "|b|2|"} <= set(lines)


def test_topic_command_can_start_from_latest_offset(folder, invoice_topic):
    paths = {
        "source": invoice_topic,
        "output": folder / "items",
        "checkpoint": folder / "state",
    }
    assert command("flatten-topic", start="latest", **paths, **RUN_ONCE_OPTIONS) == 0
    command("publish-invoices", source=folder / "stored/invoices", output=invoice_topic)
    assert command("flatten-topic", start="latest", **paths, **RUN_ONCE_OPTIONS) == 0
    assert read_output(paths["output"]).count() == 2


def test_continuous_trigger_is_rejected_for_file_source(folder, invoice_topic):
    paths = {
        "source": invoice_topic,
        "output": "console",
        "checkpoint": folder / "state",
    }
    with pytest.raises(Exception, match="(?i)continuous"):
        command("notify", trigger="continuous", **paths)


def test_out_of_order_input_logs_late_data_warning(folder, caplog):
    source_feed = AppendableFeed(folder, "invoices")
    paths = {
        "source": source_feed.path,
        "output": folder / "sales",
        "checkpoint": folder / "state",
    }
    for days in ([1], [0, 2]):
        source_feed.add(*[invoice(at(days=day)) for day in days])
        assert command("store-windows", **paths, **RUN_ONCE_OPTIONS) == 0
    assert "store-windows batch 0: 1 rows" in caplog.text
    assert "dropped rows that came too late" in caplog.text


def test_route_substitutes_placeholder_in_topic_address(folder):
    source_feed = AppendableFeed(folder, "invoice_topic")
    source_feed.add(make_message({"CustomerType": "PRIME"}), make_message("junk"))
    paths = {"source": source_feed.path / "*.parquet", "checkpoint": folder / "state"}
    assert (
        command("route", output=folder / "to-{route}", **paths, **RUN_ONCE_OPTIONS) == 0
    )
    assert collect_sorted_rows(
        read_output(folder / "to-dead-letters"), "msg_value"
    ) == [(b"junk",)]
    assert read_output(folder / "to-loyalty").count() == 1


def test_replay_writes_output(spark, folder, awkward_feeds):
    assert (
        command(
            "replay", "flatten_keep_empty", data=awkward_feeds, output=folder / "rows"
        )
        == 0
    )
    output_df = spark.read.parquet(str(folder / "rows")).select("arrival_id").distinct()
    assert_rows_equal(
        output_df, query_duckdb(awkward_feeds, "SELECT arrival_id FROM invoices")
    )
