"""Joins that handle key skew by broadcasting or salting."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
)

BROADCAST_LIMIT_BYTES = 16 << 20


def lookup(
    df: DataFrame,
    dimension: DataFrame,
    key: str,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
    num_salts: int = 32,
) -> DataFrame:
    """Left-join a table or stream to a static dimension table with one row per key.

    The dimension is broadcast if Spark's size estimate is within ``broadcast_limit``. Otherwise
    ``df`` is salted into ``num_salts`` buckets and the dimension is replicated to each.
    """
    size_bytes = int(
        dimension._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    if size_bytes <= broadcast_limit:
        return df.join(broadcast(dimension), key, "left")
    salted = df.withColumn("lane", _row_salt(num_salts))
    replicated = dimension.withColumn("lane", explode(_all_salts(num_salts)))
    return salted.join(replicated, [key, "lane"], "left").drop("lane")


@dataclass(frozen=True)
class HotKeys:
    """The skewed keys on each side of a join, and the number of salt buckets (``lanes``)."""

    left: Sequence[str] = ()
    right: Sequence[str] = ()
    lanes: int = 32


def find_hot_keys(
    left: DataFrame, right: DataFrame, key: str, also: Sequence[str] = ()
) -> HotKeys:
    """Find each side's ``key`` values that hold over a quarter of one core's share of the rows."""
    cores = left.sparkSession.sparkContext.defaultParallelism
    keys_per_side = [
        _find_frequent_keys(side, key, also, 4 * cores) for side in (left, right)
    ]
    return HotKeys(*keys_per_side, lanes=4 * cores)


def join_streams(
    left: DataFrame,
    right: DataFrame,
    key: str,
    hot_keys: HotKeys = HotKeys(),
    also: Sequence[str] = (),
) -> DataFrame:
    """Inner-join two streams or tables on ``key`` and the additional join keys in ``also``.

    Rows with a hot key are salted, and the other side's matching rows are replicated to every salt
    bucket. ``hot_keys`` determines state partitioning, so it must not change for a given checkpoint.
    """
    join_keys = [key, *also]
    if hot_keys.left:
        left, right = _salt_hot_keys(
            left, right, col(key).isin(*hot_keys.left), hot_keys.lanes, "left_lane"
        )
        join_keys.append("left_lane")
    if hot_keys.right:
        right, left = _salt_hot_keys(
            right, left, col(key).isin(*hot_keys.right), hot_keys.lanes, "right_lane"
        )
        join_keys.append("right_lane")
    return left.join(right, join_keys).drop("left_lane", "right_lane")


def _find_frequent_keys(
    df: DataFrame, key: str, also: Sequence[str], num_salts: int
) -> list[str]:
    """Return the keys of groups with over ``1 / num_salts`` of all rows and over ``num_salts`` rows."""
    group = to_json(struct(key, *also))
    top_k = call_function("approx_top_k", group, lit(num_salts), lit(10 * num_salts))
    top_groups, row_count = df.filter(isnotnull(key)).agg(top_k, F.count("*")).first()
    threshold = max(row_count / num_salts, num_salts)
    return sorted(
        {json.loads(group)[key] for group, count in top_groups if count > threshold}
    )


def _salt_hot_keys(
    skewed: DataFrame,
    other: DataFrame,
    is_hot: Column,
    num_salts: int,
    salt_column: str,
) -> tuple[DataFrame, DataFrame]:
    salt = when(is_hot, _row_salt(num_salts)).otherwise(0)
    all_salts = when(is_hot, _all_salts(num_salts)).otherwise(array(lit(0)))
    return skewed.withColumn(salt_column, salt), other.withColumn(
        salt_column, explode(all_salts)
    )


def _row_salt(num_salts: int) -> Column:
    """Hash the row and partition ID into a salt that spreads duplicates and is stable on retry."""
    return pmod(F.hash("*", spark_partition_id()), lit(num_salts))


def _all_salts(num_salts: int) -> Column:
    return sequence(lit(0), lit(num_salts - 1))
