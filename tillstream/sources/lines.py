"""Streaming text sources with a single ``line_text`` column."""

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from tillstream.sources.feeds import read_feed_stream
from tillstream.storage.files import SharedPath


def read_line_stream(spark: SparkSession, uri: str, **options: object) -> DataFrame:
    """Stream lines from ``socket://<host>:<port>``, a ``*.parquet`` feed or a folder of text files.

    The socket source cannot be replayed after a failure, so use it only for testing.
    """
    url = urlsplit(uri)
    if url.scheme == "socket":
        lines = spark.readStream.load(format="socket", host=url.hostname, port=url.port)
    elif uri.endswith(".parquet"):
        lines = read_feed_stream(
            SharedPath(spark, uri), "text_lines", **options
        ).select("line_text")
    else:
        lines = spark.readStream.load(uri, "text", **options)
    return lines.toDF("line_text")
