"""Fixed-rate streaming source for load tests."""

from pyspark.sql import DataFrame, SparkSession


def read_rate_stream(
    spark: SparkSession, rows_per_second: int, num_partitions: int = 1
) -> DataFrame:
    """Generate rows with a ``timestamp`` and a ``value`` counting from 0, at a wall-clock rate."""
    return spark.readStream.load(
        format="rate", rowsPerSecond=rows_per_second, numPartitions=num_partitions
    )
