"""Test the CSV codec against Python's csv module and synthetic malformed records."""

import csv
import io
import random

from pyspark.sql.functions import get

from tests.support import evaluate_expression
from tillstream.functions.csv_codec import to_csv_record, parse_record
from tillstream.schemas import DOUBLE, INT, STRING, record

STRING_SCHEMA = record(a=STRING, b=STRING, c=STRING)
MIXED_SCHEMA = record(code=STRING, count=INT, price=DOUBLE)


def generate_rows(count: int = 3000) -> list[list[str]]:
    rng = random.Random(3)
    alphabet = ['"', ",", "\n", "\r", "\\", " ", "\t", "#", "\0", "a", "é", "😀"]
    return [
        ["".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in STRING_SCHEMA]
        for _ in range(count)
    ]


def written(row: list[str], quoting: int) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(row)
    return buffer.getvalue().removesuffix("\r\n")


def test_parses_records_from_stdlib_writer(spark):
    rows = generate_rows()
    lines = [
        written(row, (csv.QUOTE_MINIMAL, csv.QUOTE_ALL)[n % 2])
        for n, row in enumerate(rows)
    ]
    decoded = evaluate_expression(
        spark, lines, "string", lambda value: parse_record(value, STRING_SCHEMA)
    )
    for row, actual in zip(rows, decoded, strict=True):
        assert actual == {
            name: text or None for name, text in zip(STRING_SCHEMA.names, row)
        }


def test_encoded_records_round_trip_through_stdlib_reader(spark):
    def encode_row(row):
        return to_csv_record(
            *[get(row, index).alias(name) for index, name in enumerate("abc")]
        )

    rows = generate_rows()
    for row, line in zip(
        rows, evaluate_expression(spark, rows, "array<string>", encode_row), strict=True
    ):
        assert list(csv.reader(io.StringIO(line, newline=""), strict=True)) == [row]


def test_parses_quoted_or_empty_numbers_and_preserves_leading_zeros_in_codes(spark):
    lines = ["007,-3,1.5e2", '"007","4",".5"', ',"",']
    decoded = evaluate_expression(
        spark, lines, "string", lambda value: parse_record(value, MIXED_SCHEMA)
    )
    values = [tuple(fields.values()) for fields in decoded]
    assert values == [("007", -3, 150.0), ("007", 4, 0.5), (None, None, None)]


def test_malformed_records_parse_to_null(spark):
    lines = [
        None,
        b"",
        b"code,count,price",
        b"a,1",
        b"a,1,2,",
        b'"a,1,2',
        b'"a"b,1,2',
        b"\xff,1,2",
    ]
    lines += [
        b"a,1.0,2",
        b"a,2147483648,2",
        b"a, 1,2",
        b"a,1,NaN",
        b"a,1,2d",
        b"a,1,2\na,1,2",
    ]
    lines += [b"a,1,1e999", b"a,1,-1e999"]
    decoded = evaluate_expression(
        spark, lines, "binary", lambda value: parse_record(value, MIXED_SCHEMA)
    )
    assert dict(zip(lines, decoded)) == dict.fromkeys(lines)
