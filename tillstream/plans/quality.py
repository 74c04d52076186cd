"""Plans that run data quality checks on the feeds and separate valid from invalid records."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, length, sha2

from tillstream.jobs import intake
from tillstream.operators import json_schema, quality, routes
from tillstream.operators.ranking import with_row_number
from tillstream.operators.skew import salted_join
from tillstream.schemas import INVOICE_SCHEMA
from tillstream.sources.feeds import read_feed
from tillstream.sources.replay import FILES_PER_BATCH, Replay
from tillstream.sources.topics import POSITION_COLUMNS, FolderTopic, decode_key, origin
from tillstream.storage.tables import AppendTable, SnapshotTable
from tillstream.streaming.sinks import FileSink


def file_intake_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored invoice files through a landing directory and return the ingestion ledger.

    Files are cleared after processing, so the ledger is the audit record of each file's line,
    invoice and item counts and total amount. Malformed lines are saved with their file name.
    """
    with Replay(spark, data_dir) as replay:
        ledger = intake.ledger_table(replay.output("ledger"))
        malformed_table = AppendTable(replay.output("broken-lines"))
        landing = replay.landed()
        replay.play(
            intake.start_ledger,
            landing,
            ledger,
            malformed_table,
            files_per_batch=FILES_PER_BATCH,
        )
        return ledger.read(
            like=quality.file_summaries(quality.decode_file_lines(landing.read()))
        )


def route_invoices_to_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out the invoice topic to four target topics and return each record's destinations.

    Home deliveries go to dispatch and members' invoices to the loyalty team, both unchanged.
    Malformed records go to 'dead-letters' and the rest to 'other', so no record is lost.
    """
    with Replay(spark, data_dir) as replay:
        topics = {route: FolderTopic(replay.output(route)) for route in intake.ROUTES}
        replay.play(intake.start_router, replay.stream("invoice_topic"), topics)
        return reduce(
            DataFrame.union, [topic.read() for topic in topics.values()]
        ).select(
            col("topic").alias("target_topic"),
            *origin(),
            decode_key(),
            length("msg_value").alias("value_bytes"),
        )


def rekey_invoice_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rekey the invoice topic by card number and return each record's position and payload hash.

    Tills send records without keys, so a card's invoices are spread across all partitions. After
    rekeying they share one partition, in arrival order; ``key_place`` is the 1-based rank per key.
    """
    with Replay(spark, data_dir) as replay:
        topic = FolderTopic(replay.output("invoices-by-card"))
        replay.play(
            intake.start_rekey, replay.stream("invoice_topic", ordered=True), topic
        )
        published_df = topic.read().select(
            decode_key(),
            sha2("msg_value", 256).alias("value_sha256"),
            col("partition_id").alias("target_partition"),
            col("msg_offset").alias("target_offset"),
        )
        numbered_df = with_row_number(
            published_df, ["key", "target_offset"], replay, keep=True
        )
        keyed_df = numbered_df.filter(isnotnull("key"))
        null_key_df = numbered_df.filter(isnull("key"))
        # A card's row numbers are contiguous, so one min/max pass also gives the join its key counts.
        min_row_no = F.min("row_no")
        max_row_no = F.max("row_no")
        key_stats_df = keyed_df.groupBy("key").agg(
            (max_row_no - min_row_no + 1).alias("count"), min_row_no.alias("first")
        )
        repeated_keys_df = key_stats_df.filter("count > 1")
        ranked_df = (
            salted_join(
                keyed_df,
                repeated_keys_df,
                "key",
                "row_no",
                "left",
                sizes=repeated_keys_df,
            )
            .withColumn("key_place", col("row_no") - coalesce("first", "row_no") + 1)
            .unionByName(null_key_df, allowMissingColumns=True)
        )
        return ranked_df.select("key", "key_place", *published_df.columns[1:])


def quarantine_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the invoice topic into valid and quarantined records and return each record's verdict.

    A valid invoice has a number, a timestamp, a total and at least one item. Other records are
    quarantined unchanged with the first failure reason, so one bad producer cannot stop the job.
    """
    with Replay(spark, data_dir) as replay:
        output_tables = [
            AppendTable(replay.output(name)) for name in ("invoices", "quarantine")
        ]
        replay.play(
            intake.start_quarantine, replay.stream("invoice_topic"), *output_tables
        )
        columns = [*POSITION_COLUMNS, "verdict", "InvoiceNumber", "value_bytes"]
        return reduce(
            DataFrame.union, [table.read().select(columns) for table in output_tables]
        )


def repair_drifted_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce each invoice's total and item count to the declared types.

    Some tills send the total as a string or the count as 4.0, which strict decoding reads as null.
    ``outcome`` indicates whether a record was unchanged, was repaired or lost a value.
    """
    with Replay(spark, data_dir) as replay:
        repaired_sink = FileSink(replay.output("invoices"))
        replay.play(
            intake.start_drift_repair, replay.stream("invoice_topic"), repaired_sink
        )
        return repaired_sink.read()


def infer_invoice_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of every field in the invoice files and save the result for later runs.

    Scans all lines rather than a sample, since a single line can add a field or widen a type.
    Nested fields are named by their dotted path.
    """
    with Replay(spark, data_dir) as replay:
        fields_table = SnapshotTable(replay.output("fields"))
        return intake.save_inferred_schema(replay.table("invoice_files"), fields_table)


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report undeclared fields and type mismatches in the invoice topic per day.

    Decoding silently drops undeclared fields and nulls mismatched values, so producer changes show
    up here first. A record counts once per field and JSON type.
    """
    return json_schema.detect_schema_drift(
        read_feed(spark, data_dir, "invoice_topic"), INVOICE_SCHEMA
    )


def invoice_amount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoice totals, item counts, taxes and line values that differ from the expected value.

    Returns one row per failed rule with the stated and expected values, to help identify faulty
    tills. The tolerance is one cent; a missing stated value fails the rule.
    """
    return quality.find_amount_mismatches(read_feed(spark, data_dir, "invoices"))


def till_clock_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each till's invoices by timestamp status: timely, late, ahead, in seconds or missing.

    Windows and joins only include timely invoices, so this shows which tills' sales are excluded
    and whether the till's clock or its connection needs fixing.
    """
    with Replay(spark, data_dir) as replay:
        tills_table = intake.till_table(replay.output("tills"))
        replay.play(intake.start_clock_audit, replay.stream("invoices"), tills_table)
        return tills_table.read()


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing offsets and duplicate payloads for each partition of the four topics.

    Offset gaps may indicate data loss and duplicate payloads may indicate redelivery, so check this
    first when totals disagree.
    """
    topic_names = ["invoice_topic", "item_topic", "item_csv_topic", "reward_topic"]
    return quality.audit_offsets(
        {name: read_feed(spark, data_dir, name) for name in topic_names}
    )


def reconcile_files_with_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each invoice arrived by file, topic or both, and whether the totals match.

    The file feed can only be retired once no invoices arrive exclusively through it. The comparison
    uses the latest copy of the invoice from each source.
    """
    files_df = read_feed(spark, data_dir, "invoice_files")
    return routes.reconcile(files_df, read_feed(spark, data_dir, "invoice_topic"))
