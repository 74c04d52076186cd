"""Ranking and row numbering without shuffling all rows into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from tillstream.storage.workspace import Workspace


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their row number in ``place``.

    Spark optimizes this pattern by keeping only ``limit`` rows per group in each task before the
    shuffle, so groups can be of any size.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= limit)


def rank_by_count(df: DataFrame, count_col: str) -> DataFrame:
    """Add each row's rank by ``count_col`` (``place``, equal on ties) and its ``share`` of the total.

    Only the distinct counts are sorted in a single partition. If the counts sum to N, there are
    fewer than sqrt(2N) distinct values, regardless of the number of rows.
    """
    preceding_window = Window.orderBy(desc(count_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    total = F.sum(col(count_col) * col("ties")).over(Window.partitionBy())
    ranks = (
        df.groupBy(count_col)
        .agg(count("*").alias("ties"))
        .select(
            count_col,
            (zeroifnull(F.sum("ties").over(preceding_window)) + 1)
            .cast("int")
            .alias("place"),
            (col(count_col) / total).alias("share"),
        )
    )
    return df.join(ranks, count_col).select(*df.columns, "place", "share")


def with_row_number(
    df: DataFrame, order: Sequence[str], workspace: Workspace, keep: bool = False
) -> DataFrame:
    """Add a consecutive, zero-based ``row_no``, sorted by ``order`` if it is not empty.

    Each range partition is numbered independently, then offset by the sizes of the preceding ones.
    The partitions are materialized first because their boundaries are sampled. The result reads
    from that materialized data; with ``keep`` it remains readable after the run.
    """
    materialize = workspace.keep if keep else workspace.stage
    partitioned = materialize(
        (df.orderBy(*order) if order else df).withColumns(
            {"range": spark_partition_id(), "row_no": monotonically_increasing_id()}
        )
    )
    preceding_window = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy("range")
        .agg(count("*").alias("size"), F.min("row_no").alias("first"))
        .select(
            "range",
            (zeroifnull(F.sum("size").over(preceding_window)) - col("first")).alias(
                "shift"
            ),
        )
    )
    global_row_no = (col("row_no") + col("shift")).alias("row_no")
    # Broadcast explicitly, or Spark shuffles all rows before it sees how small the offsets table is.
    # Every partition has an offset, but a left join can be optimized away when ``row_no`` is unused.
    return partitioned.join(broadcast(offsets), "range", "left").select(
        *df.columns, global_row_no
    )
