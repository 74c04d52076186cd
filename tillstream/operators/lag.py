"""Consumer lag metrics, reported as one row per topic partition."""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillstream.functions.clock import utc_date

_METRIC_COLUMNS = [
    "records",
    "first_offset",
    "last_offset",
    "read_position",
    "offset_lag",
]
_LOG_ENTRY_SCHEMA = pa.schema(
    {"batch_day": pa.date32()}
    | dict.fromkeys(["partition_id", *_METRIC_COLUMNS], "int64")
)


def build_lag_entries(
    batch: DataFrame,
    previous_positions: Mapping[int, int],
    end_offsets: Mapping[int, int],
) -> tuple[DataFrame, dict[int, int]]:
    """Return one log row per partition, and each partition's read position after ``batch``.

    Lag is the partition's end offset minus its read position, so it includes offset gaps. It is
    null until a record has been read from the partition.
    """
    batch_stats = batch.groupBy("partition_id").agg(
        count("*").alias("records"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        utc_date(F.max("appended_at")).alias("batch_day"),
    )
    batch_stats = {row.partition_id: row.asDict() for row in batch_stats.collect()}
    batch_day = max(
        (stats["batch_day"] for stats in batch_stats.values()), default=None
    )

    entries, positions = [], dict(previous_positions)
    for partition in end_offsets.keys() | batch_stats.keys():
        entry = batch_stats.get(
            partition, {"partition_id": partition, "records": 0}
        ) | {"batch_day": batch_day}
        if entry["records"]:
            positions[partition] = max(
                positions.get(partition, entry["last_offset"]), entry["last_offset"]
            )
        if (position := positions.get(partition)) is not None:
            lag = end_offsets.get(partition, position) - position
            entry |= {"read_position": position, "offset_lag": lag}
        entries.append(entry)
    entries_df = batch.sparkSession.createDataFrame(
        pa.Table.from_pylist(entries, _LOG_ENTRY_SCHEMA)
    )
    return entries_df.coalesce(1), positions
