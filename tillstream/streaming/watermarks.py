"""Watermarks and end-of-input markers for closing windows and triggering timeouts."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from tillstream.functions.clock import (
    HOUR,
    MAX_DELAY,
    MAX_LEAD,
    event_time,
    format_interval,
    is_on_time,
    shift_timestamp,
    slot,
)
from tillstream.storage.files import SharedPath

# Sentinel timestamp for the end-of-input marker, later than that of any real row.
END_OF_INPUT = datetime(9000, 1, 1, tzinfo=UTC)

# The most an on-time row's event time can lag that of an earlier arrival. Spark drops rows that
# fall exactly on the watermark, hence the extra millisecond.
WATERMARK_DELAY = MAX_DELAY + MAX_LEAD + timedelta(milliseconds=1)

# By default, Spark filters late rows using the watermark from two batches ago, unless a no-data
# batch runs in between. These settings make it use the same watermark for dropping late rows and
# closing windows, and close windows without waiting for more input.
EAGER_WATERMARK_CONF = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
}


def with_end_marker(stream_df: DataFrame, signal_dir: SharedPath) -> DataFrame:
    """Add an end-of-input marker to the stream once ``close(signal_dir)`` has been called.

    Only newer rows advance the watermark, so without the marker a bounded stream would never close
    its final windows.
    """
    signal_df = stream_df.sparkSession.readStream.text(str(signal_dir.mkdirs()))
    marker_df = signal_df.select(lit(END_OF_INPUT).alias("arrived_at"))
    return stream_df.unionByName(marker_df, allowMissingColumns=True)


def close(signal_dir: SharedPath) -> None:
    """Signal the end of input."""
    (signal_dir / "end").write_text("end of input\n")


def is_end_marker(time_col: str = "arrived_at") -> Column:
    return col(time_col) == lit(END_OF_INPUT)


def timely(
    df: DataFrame, condition: Column | None = None, time_expr: Column | None = None
) -> DataFrame:
    """Keep on-time rows matching ``condition``, plus any end marker, and add ``event_time``.

    ``time_expr`` is the event time and defaults to the invoice's. Pass filters as ``condition``:
    Spark would push a downstream filter below the watermark, where it would drop the marker.
    """
    time_expr = event_time() if time_expr is None else time_expr
    predicate = (
        is_on_time(time_expr)
        if condition is None
        else is_on_time(time_expr) & condition
    )
    event_time_expr = when(is_end_marker(), col("arrived_at")).otherwise(time_expr)
    return df.filter(is_end_marker() | predicate).withColumn(
        "event_time", event_time_expr
    )


def apply_watermark(df: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Apply the tightest lossless watermark to the output of ``timely`` and drop the end marker."""
    return df.withWatermark(time_col, format_interval(WATERMARK_DELAY)).filter(
        ~is_end_marker(time_col)
    )


def buffer_until_hour_complete(
    df: DataFrame, before: timedelta, after: timedelta
) -> DataFrame:
    """Buffer rows from ``apply_watermark`` until the watermark passes their padded hourly window.

    Each hour's rows are emitted in one batch with ``is_due`` set, along with unflagged copies of
    the rows up to ``before`` ahead of the hour and ``after`` past it, so a batch operator can
    compute final results. Identical rows are deduplicated. State is keyed by window and the entire
    row, which avoids key skew.
    """
    window = F.window(
        "event_time",
        format_interval(before + HOUR + after),
        format_interval(HOUR),
        format_interval(-before % HOUR),
    )
    buffered_df = df.groupBy(window, struct(*df.columns).alias("row")).count()
    is_due = slot("row.event_time", HOUR) == slot(
        shift_timestamp("window.start", before), HOUR
    )
    return buffered_df.select("row.*", is_due.alias("is_due"))
