"""Data quality checks for individual payloads, input files and topic offsets."""

import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    isnull,
    lag,
    length,
    lit,
    regexp_extract,
    rtrim,
    sha2,
    shiftright,
    struct,
    unhex,
    unix_seconds,
    when,
    zeroifnull,
)

from tillstream.functions.binding import once
from tillstream.functions.clock import DAY, event_time, is_on_time, micros
from tillstream.functions.json_codec import parse_object
from tillstream.operators.decode import decode_invoice, decode_json, filter_readable
from tillstream.operators.flatten import line_items
from tillstream.schemas import DOUBLE, STRING, record
from tillstream.sources.topics import POSITION_COLUMNS

# Each tax as a fraction of the invoice total.
TAX_RATES = {"cgst": 0.025, "sgst": 0.025, "cess": 0.00125}

# Offsets are checked in blocks of 2^16, so that no task sorts an entire topic partition.
_BLOCK_BITS = 16


def with_verdict(records: DataFrame) -> DataFrame:
    """Decode invoice records and add a ``verdict``: 'ok', or the first validation failure."""
    verdict = (
        when(zeroifnull(length("msg_value")) == 0, "empty")
        .when(col("broken"), "not_object")
        .when(zeroifnull(length("InvoiceNumber")) == 0, "no_number")
        .when(isnull("CreatedTime"), "no_time")
        .when(isnull("TotalAmount"), "no_amount")
        .when(zeroifnull(array_size("InvoiceLineItems")) == 0, "no_items")
        .otherwise("ok")
    )
    return decode_invoice(records).withColumn("verdict", verdict)


def repair_drift(records: DataFrame) -> DataFrame:
    """Recover totals sent as strings and item counts sent as decimals, which would decode to null.

    ``outcome`` is 'lost' if a value could not be recovered, else 'repaired' or 'unchanged'.
    """
    string_schema = record(
        InvoiceNumber=STRING, TotalAmount=STRING, NumberOfItems=STRING
    )
    numeric_fields = parse_object(
        col("msg_value"), record(TotalAmount=DOUBLE, NumberOfItems=DOUBLE)
    )
    decoded = filter_readable(decode_json(records, string_schema)).select(
        "*", once(numeric_fields).alias("numbers")
    )
    total_text = col("TotalAmount")
    count_text = col("NumberOfItems")

    parsed_total = when(
        total_text.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), total_text.try_cast("double")
    )
    total = coalesce(
        "numbers.TotalAmount", when(F.abs(parsed_total) < math.inf, parsed_total)
    )
    item_count = when(
        _is_whole_number(count_text), col("numbers.NumberOfItems").try_cast("int")
    )

    is_lost = (total_text.isNotNull() & total.isNull()) | (
        count_text.isNotNull() & item_count.isNull()
    )
    total_is_text = total.isNotNull() & isnull("numbers.TotalAmount")
    is_repaired = total_is_text | count_text.rlike("[.eE]")
    outcome = when(is_lost, "lost").when(is_repaired, "repaired").otherwise("unchanged")
    return decoded.select(
        *POSITION_COLUMNS,
        "InvoiceNumber",
        total.alias("TotalAmount"),
        item_count.alias("NumberOfItems"),
        outcome.alias("outcome"),
    )


def find_amount_mismatches(invoices: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Return one row per stated total, count, tax or line value that differs from the expected one."""
    item_sum = aggregate(
        "line_items.total_value", lit(0.0), lambda acc, x: acc + zeroifnull(x)
    )
    rules = {
        "total": ("total_amount", zeroifnull(item_sum)),
        "count": ("number_of_items", zeroifnull(array_size("line_items.total_value"))),
        **{tax: (tax, col("total_amount") * rate) for tax, rate in TAX_RATES.items()},
    }

    def build_check(rule: str, stated_col: str, expected: Column) -> Column:
        return struct(
            lit(rule).alias("rule"),
            col(stated_col).cast("double").alias("stated"),
            expected.cast("double").alias("expected"),
        )

    invoice_checks = invoices.select(
        "arrival_id",
        lit(0).alias("item_no"),
        "invoice_number",
        explode(
            array(*[build_check(rule, *operands) for rule, operands in rules.items()])
        ).alias("check"),
    )
    line_checks = line_items(invoices, "item_price", "item_qty", "total_value").select(
        "arrival_id",
        "item_no",
        "invoice_number",
        build_check("line", "total_value", col("item_price") * col("item_qty")).alias(
            "check"
        ),
    )
    stated = col("check.stated")
    expected = col("check.expected")
    is_mismatch = expected.isNotNull() & (
        stated.isNull() | (F.abs(stated - expected) > tolerance)
    )
    mismatches = invoice_checks.unionByName(line_checks).filter(is_mismatch)
    return mismatches.select(
        "arrival_id", "check.rule", "item_no", "invoice_number", stated, expected
    )


def summarize_clock_faults(invoices: DataFrame) -> DataFrame:
    """Count each POS terminal's invoices by the status of their sale timestamp.

    A timestamp is ``in_seconds`` if, read as epoch seconds, it is within a day of the arrival time.
    Otherwise it is ``unset``, ``timely``, ``ahead`` of the arrival time or ``late``.
    """
    sold_at = event_time()
    arrival_seconds = unix_seconds("arrived_at")
    seconds_per_day = micros(DAY) // 10**6
    verdict = (
        when(
            col("created_time").between(
                arrival_seconds - seconds_per_day, arrival_seconds + seconds_per_day
            ),
            "in_seconds",
        )
        .when(sold_at.isNull(), "unset")
        .when(is_on_time(sold_at), "timely")
        .when(sold_at > col("arrived_at"), "ahead")
        .otherwise("late")
    )
    verdicts = ["timely", "late", "ahead", "in_seconds", "unset"]
    counts = [count_if(col("verdict") == name).alias(name) for name in verdicts]
    return (
        invoices.withColumn("verdict", verdict)
        .groupBy("store_id", "pos_id")
        .agg(*counts)
    )


def decode_file_lines(lines: DataFrame) -> DataFrame:
    """Decode invoice file lines, parsing only the fields that ``file_summaries`` needs."""
    return decode_invoice(lines, ["TotalAmount", "ItemQty"], "line_text")


def file_summaries(lines: DataFrame) -> DataFrame:
    """Aggregate ``decode_file_lines`` output into counts and a total amount per file."""
    return lines.groupBy("file_name").agg(
        count("*").alias("line_count"),
        count_if(~col("broken")).alias("invoice_lines"),
        count_if("broken").alias("broken_lines"),
        F.sum(zeroifnull(array_size("InvoiceLineItems"))).alias("item_rows"),
        F.sum("TotalAmount").alias("total_amount"),
    )


def audit_offsets(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Count missing offsets and duplicate payloads per topic and partition."""
    records = reduce(
        DataFrame.unionByName,
        [df.withColumn("source", lit(name)) for name, df in topics.items()],
    )
    partition_cols = ["source", "partition_id"]
    # Treat each record as an offset range without gaps. The same merge then rolls ranges up into
    # blocks, and blocks into whole partitions.
    record_ranges = records.select(
        *partition_cols,
        shiftright("msg_offset", _BLOCK_BITS).alias("block"),
        lit(1).alias("records"),
        col("msg_offset").alias("first_offset"),
        col("msg_offset").alias("last_offset"),
        *[lit(0).alias(name) for name in ("missing_offsets", "gaps", "longest_gap")],
    )
    coverage = _merge_ranges(
        _merge_ranges(record_ranges, [*partition_cols, "block"]), partition_cols
    )

    # Only a SHA-256 digest of each payload is shuffled.
    digests = records.select(
        *partition_cols, unhex(sha2("msg_value", 256)).alias("digest")
    )
    duplicate_counts = digests.groupBy(*partition_cols).agg(
        (count("digest") - count_distinct("digest")).alias("repeated_values")
    )
    return coverage.join(duplicate_counts, partition_cols)


def _merge_ranges(ranges: DataFrame, group_cols: list[str]) -> DataFrame:
    previous_end = lag("last_offset").over(
        Window.partitionBy(*group_cols).orderBy("first_offset")
    )
    gap = col("gap")
    return (
        ranges.withColumn("gap", zeroifnull(col("first_offset") - previous_end - 1))
        .groupBy(*group_cols)
        .agg(
            F.sum("records").alias("records"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.sum(col("missing_offsets") + gap).alias("missing_offsets"),
            F.sum(col("gaps") + (gap > 0).cast("int")).alias("gaps"),
            F.max(greatest("longest_gap", gap)).alias("longest_gap"),
        )
    )


def _is_whole_number(number_text: Column) -> Column:
    """Check if a JSON number is whole from its text, since a double can lose the fractional part."""
    integer_part, fraction, exponent = (
        regexp_extract(
            number_text, r"\A-?([0-9]+)\.?([0-9]*)[eE]?([-+]?[0-9]*)\z", group
        )
        for group in (1, 2, 3)
    )
    num_digits = length(rtrim(concat(integer_part, fraction), lit("0")))
    return (num_digits == 0) | (
        num_digits - length(integer_part) <= zeroifnull(exponent.try_cast("double"))
    )
