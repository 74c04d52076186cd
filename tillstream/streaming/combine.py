"""Map-side combining for stateful operators that lack partial aggregation."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def pre_aggregate(df: DataFrame, **aggregates: str) -> DataFrame:
    """Aggregate within each Arrow batch, grouping by all columns not in ``aggregates``.

    ``aggregates`` maps a column to an Arrow aggregate such as ``min``; if empty, each batch is
    deduplicated. ``dropDuplicates`` and ``applyInPandasWithState`` shuffle every streaming row by
    key, and Spark does not allow an aggregation before the latter. This step needs no state or
    shuffle, and reduces thousands of rows for a hot key to a few.
    """
    columns = df.columns
    group_keys = [name for name in columns if name not in aggregates]

    def aggregate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.Table.from_batches([batch]).group_by(
                group_keys, use_threads=False
            )
            aggregated = grouped.aggregate(list(aggregates.items()))
            yield from aggregated.rename_columns([*group_keys, *aggregates]).select(
                columns
            ).to_batches()

    return df.mapInArrow(aggregate_batches, df.schema)
