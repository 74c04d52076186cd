"""Map, flat map, filter and reduce with caller-supplied functions, for streams and tables.

A ``RowRule`` takes the whole row as one struct column and returns a column. When built from Spark
functions, it runs in the JVM and reads only the fields it uses. For arbitrary Python code, pass a
``pandas_udf`` or ``arrow_udf``, which has the same signature.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, explode, isnotnull, struct
from pyspark.sql.types import ArrayType, StructType

from tillstream.functions import pairwise

# Pickle the helper module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(pairwise)

RowRule = Callable[[Column], Column]


def map_rows(df: DataFrame, func: RowRule, schema: StructType) -> DataFrame:
    """Map each row to one output row. ``func`` returns a struct, which is cast to ``schema``."""
    return df.select(func(_row_struct(df)).cast(schema).alias("mapped")).select(
        "mapped.*"
    )


def flat_map_rows(df: DataFrame, func: RowRule, schema: StructType) -> DataFrame:
    """Map each row to zero or more rows. ``func`` returns an array of structs; nulls are skipped."""
    # Apply the function in a separate projection: inside a generator it would read every column.
    arrays = df.select(func(_row_struct(df)).cast(ArrayType(schema)).alias("made"))
    exploded = arrays.select(explode("made").alias("made"))
    return exploded.where(isnotnull("made")).select("made.*")


def filter_rows(df: DataFrame, condition: RowRule) -> DataFrame:
    """Return the rows for which ``condition`` is true."""
    return df.where(condition(_row_struct(df)))


def count_by_value(df: DataFrame, field: str) -> DataFrame:
    """Count the ``occurrences`` of each value of a column or nested field, including null."""
    values = df.select(field)
    return values.groupBy(*values.columns).agg(count("*").alias("occurrences"))


def reduce_by_key(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Group by ``keys`` and apply ``aggregates``, a mapping of output names to expressions.

    Each task partially aggregates its rows first. On a stream the partial results are the query's
    state, and ``Run.parallelism`` sets the number of state partitions.
    """
    return df.groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )


def reduce_rows(df: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
    """Aggregate all rows into a single row."""
    return reduce_by_key(df, [], aggregates)


def fold_by_key(
    df: DataFrame, keys: Sequence[str], combine: pairwise.Combine
) -> DataFrame:
    """Reduce a table's rows per key with a custom function that has no built-in Spark aggregate.

    ``combine`` must be associative and commutative. It takes two Arrow tables of equal length and
    returns the row-wise combined values for each non-key column. Each task pre-aggregates its rows
    before the shuffle, so without keys only one row per task is left to merge. For streams, see
    ``start_fold`` and ``start_whole_fold`` in ``jobs.summaries``.
    """
    fold_partition = partial(pairwise.fold_batches, keys=list(keys), combine=combine)
    schema = df.schema.toNullable()
    partials = df.to(schema).mapInArrow(fold_partition, schema)
    if not keys:
        return partials.repartition(1).mapInArrow(fold_partition, schema)
    return (
        partials.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(fold_partition, schema)
    )


def _row_struct(df: DataFrame) -> Column:
    return struct(*df.columns)
