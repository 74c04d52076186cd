"""Decode message payloads into columns.

Each decoder preserves all input rows and columns, and adds the payload's fields and a ``broken``
flag. A malformed payload yields all-null fields and never fails the job. The job decides whether
to keep, drop or quarantine such rows.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull
from pyspark.sql.types import StructType

from tillstream.functions.avro_codec import AvroSchema, from_avro
from tillstream.functions.binding import once
from tillstream.functions.csv_codec import parse_record
from tillstream.functions.json_codec import parse_object
from tillstream.schemas import FLAT_ITEM_SCHEMA, INVOICE_SCHEMA, prune_schema


def decode_json(
    records: DataFrame, schema: StructType, payload_column: str = "msg_value"
) -> DataFrame:
    return _unpack_payload(records, parse_object(col(payload_column), schema))


def decode_invoice(
    records: DataFrame,
    fields: Iterable[str] = INVOICE_SCHEMA.names,
    payload_column: str = "msg_value",
) -> DataFrame:
    """Decode JSON invoices, parsing only ``fields``, which may include nested fields."""
    return decode_json(records, prune_schema(INVOICE_SCHEMA, fields), payload_column)


def decode_avro(
    records: DataFrame,
    writer_schema: AvroSchema,
    reader_schema: AvroSchema | None = None,
) -> DataFrame:
    return _unpack_payload(
        records, from_avro(col("msg_value"), writer_schema, reader_schema)
    )


def decode_csv(records: DataFrame, schema: StructType = FLAT_ITEM_SCHEMA) -> DataFrame:
    return _unpack_payload(records, parse_record(col("msg_value"), schema))


def filter_readable(decoded: DataFrame) -> DataFrame:
    return decoded.filter(~col("broken"))


def _unpack_payload(records: DataFrame, payload: Column) -> DataFrame:
    decoded = records.select("*", once(payload).alias("decoded"))
    return decoded.select(
        *records.columns, isnull("decoded").alias("broken"), "decoded.*"
    )
