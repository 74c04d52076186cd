"""Test the Avro codec against a reference encoder and Java Avro. Malformed values are synthetic."""

import json
import random
from datetime import UTC, date, datetime
from decimal import Decimal
from unittest.mock import patch

import pytest
from pyspark.sql.functions import length, lit, struct, when

from tests.avro_by_hand import encode_avro_item, encode_varint
from tests.support import evaluate_expression
from tillstream.functions import avro_codec
from tillstream.functions.avro_codec import AvroSchema, from_avro, to_avro
from tillstream.schemas import FLAT_ITEM_SCHEMA

WRITER_SCHEMA = AvroSchema.bundled()
VALUES = {
    "string": [None, "", "a", "é😀", "x" * 200, "y" * 20_000],
    "bigint": [None, 0, -1, 63, 64, 2**63 - 1, -(2**63)],
    "int": [None, 0, -65, 2**31 - 1, -(2**31)],
    "double": [None, 0.0, -1.5, 1e300, 5e-324],
}


def generate_items(count: int = 300) -> list[dict]:
    rng = random.Random(2)
    return [
        {
            field.name: rng.choice(VALUES[field.dataType.simpleString()])
            for field in FLAT_ITEM_SCHEMA
        }
        for _ in range(count)
    ]


def make_schema_json(*fields: dict) -> str:
    return json.dumps({"type": "record", "name": "Test", "fields": fields})


def decoded(spark, values, writer=WRITER_SCHEMA, reader=None):
    return evaluate_expression(
        spark, values, "binary", lambda value: from_avro(value, writer, reader)
    )


def test_items_match_reference_encoding_and_round_trip(spark):
    items = generate_items()
    expected_bytes = [encode_avro_item(**item) for item in items]
    encoded_df = (
        spark.createDataFrame(items, FLAT_ITEM_SCHEMA)
        .coalesce(1)
        .select(to_avro(WRITER_SCHEMA))
    )
    assert encoded_df.toArrow().column(0).to_pylist() == expected_bytes
    assert decoded(spark, expected_bytes) == items


def test_java_library_decodes_encoded_values(spark):
    schema_json = make_schema_json(
        {"name": "a", "type": ["null", "string"]},
        {"name": "b", "type": "long"},
        {"name": "c", "type": ["float", "null"]},
    )
    rows = [{"a": "é", "b": -(2**40), "c": None}, {"a": None, "b": 1, "c": 2.5}]
    df = spark.createDataFrame(rows, "a string, b long, c float").coalesce(1)
    values = (
        df.select(to_avro(AvroSchema.parse(schema_json)))
        .toArrow()
        .column(0)
        .to_pylist()
    )

    avro = spark._jvm.org.apache.avro
    reader = avro.generic.GenericDatumReader(avro.Schema.Parser().parse(schema_json))
    decoders = [
        avro.io.DecoderFactory.get().binaryDecoder(value, None) for value in values
    ]
    assert [
        json.loads(reader.read(None, decoder).toString()) for decoder in decoders
    ] == rows
    assert decoded(spark, values, AvroSchema.parse(schema_json)) == rows


def test_truncated_or_malformed_value_decodes_to_null_even_with_projection(spark):
    encoded = encode_avro_item(
        InvoiceNumber="17", CreatedTime=2**50, ItemQty=300, TotalValue=1.5
    )
    truncated = [encoded[:size] for size in range(len(encoded))]
    malformed = [
        None,
        b"\x04" + encoded,
        b"\x00" + encode_varint(-1) + encoded,
        b"\x00" + b"\xff" * 40,
    ]
    actual = decoded(
        spark,
        [encoded, encoded + b"tail", *truncated, *malformed],
        reader=WRITER_SCHEMA.only(["ItemQty"]),
    )
    assert actual == [{"ItemQty": 300}] * 2 + [None] * len(truncated + malformed)


@pytest.mark.parametrize(
    ("field", "complaint"),
    [
        ({"name": "New", "type": "string"}, "needs a default"),
        (
            {"name": "CreatedTime", "type": ["int", "null"]},
            "cannot change from long to int",
        ),
        ({"name": "ItemQty", "type": "int"}, "may be null"),
        ({"name": "ItemQty", "type": {"type": "array", "items": "int"}}, "unsupported"),
    ],
)
def test_rejects_incompatible_reader_schema(folder, field, complaint):
    (folder / "reader.avsc").write_text(make_schema_json(field))
    with pytest.raises(ValueError, match=complaint):
        decoded(folder.spark, [], reader=AvroSchema.load(folder / "reader.avsc"))


def test_logical_types_match_reference_encoding_and_round_trip(spark):
    schema = AvroSchema.bundled("payment")
    hex_by_amount = {
        "0": "00",
        "1.27": "7f",
        "1.28": "0080",
        "-1.28": "80",
        "-1.29": "ff7f",
    }
    hex_by_amount |= {"999999999999.99": "5af3107a3fff"}
    common_values = (
        1,
        b"",
        datetime(1969, 12, 31, 23, 59, 59, 999999, UTC),
        date(1970, 1, 3),
    )
    rows = [
        (*common_values, Decimal(amount), amount > "1") for amount in hex_by_amount
    ] + [(None,) * 6]
    expected_bytes = [
        bytes.fromhex(
            f"0002 0000 0001 0004 00{len(amount_hex):02x}{amount_hex} 00{amount > '1':02x}"
        )
        for amount, amount_hex in hex_by_amount.items()
    ] + [b"\x02" * 6]

    encoded_df = (
        spark.createDataFrame(rows, schema.names).coalesce(1).select(to_avro(schema))
    )
    assert encoded_df.toArrow().column(0).to_pylist() == expected_bytes
    assert [
        tuple(row.values()) for row in decoded(spark, expected_bytes, schema)
    ] == rows


def test_record_with_invalid_boolean_or_decimal_decodes_to_null(spark):
    suffixes = [
        "02 0002",
        "0000 02",
        "000c 5af3107a4000 02",
        "0022" + "00" * 17 + "02",
        "0004 01",
    ]
    values = [bytes.fromhex("02020202" + suffix) for suffix in suffixes]
    assert decoded(spark, values, AvroSchema.bundled("payment")) == [None] * len(
        suffixes
    )


def test_delegates_to_spark_avro_when_available(spark):
    # spark-avro is not installed in the test environment, so mock its two functions.
    schema = AvroSchema.bundled("payment")
    with (
        patch.object(avro_codec, "has_spark_avro", return_value=True),
        patch.object(avro_codec, "spark_avro") as mock_spark_avro,
    ):
        mock_spark_avro.from_avro.side_effect = lambda value, *_: struct(
            lit(None).cast("long").alias("payment_id"),
            when(length(value) > 0, True).alias("is_whole_record"),
        )
        actual = decoded(spark, [b"\x02", b""], schema, schema.only(["payment_id"]))
        assert to_avro(schema) is mock_spark_avro.to_avro.return_value
    assert actual == [{"payment_id": None}, None]

    _, writer_json, options = mock_spark_avro.from_avro.call_args.args
    assert (
        AvroSchema.parse(writer_json)
        == AvroSchema.parse(mock_spark_avro.to_avro.call_args.args[1])
        == schema
    )
    avro = spark._jvm.org.apache.avro
    schemas = [
        avro.Schema.Parser().parse(schema_json)
        for schema_json in (writer_json, options["avroSchema"])
    ]
    decoder = avro.io.DecoderFactory.get().binaryDecoder(b"\x02" * 6, None)
    resolved = avro.generic.GenericDatumReader(*schemas).read(None, decoder).toString()
    assert json.loads(resolved) == {"payment_id": None, "is_whole_record": True}
