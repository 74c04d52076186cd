"""CSV codec for single-record payloads: comma-delimited, inner quotes doubled, no trimming."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    struct,
    to_csv,
    transform,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import DataType, FractionalType, IntegralType, StructType

from tillstream.functions.binding import bind

_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_TEXT_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_INTEGER_PATTERN = r"[+-]?[0-9]++"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def parse_record(payload: Column, schema: StructType) -> Column:
    """Parse a CSV payload into a struct, with null for empty fields.

    The struct is null unless the payload is one UTF-8 record with exactly the schema's fields
    and every number is a decimal literal that fits its type. Regexes validate and split the text
    because ``from_csv`` pads short records, accepts literals such as ``NaN`` and drops NULs.
    """
    text = try_validate_utf8(payload.cast("string"))
    record_pattern = (
        r"\A" + ",".join(_field_pattern(field.dataType) for field in schema) + r"\z"
    )
    raw_tokens = regexp_extract_all(concat(text, lit(",")), lit(f"({_TEXT_PATTERN}),"))
    unquoted = when(text.contains('"'), transform(raw_tokens, _unquote)).otherwise(
        split(text, ",")
    )

    def cast_to_schema(tokens: Column) -> Column:
        values, in_range = [], lit(True)
        for index, field in enumerate(schema):
            is_empty = tokens[index] == ""
            values.append(when(~is_empty, tokens[index].try_cast(field.dataType)))
            if isinstance(field.dataType, IntegralType):
                in_range &= is_empty | values[-1].isNotNull()
            elif isinstance(field.dataType, FractionalType):
                in_range &= is_empty | (F.abs(values[-1]) < math.inf)
        return when(
            in_range, struct(*[v.alias(n) for v, n in zip(values, schema.names)])
        )

    return when(text.rlike(record_pattern), bind(unquoted, cast_to_schema))


def to_csv_record(*fields: Column | str) -> Column:
    """Serialize the columns as one CSV record; nulls become empty fields."""
    return to_csv(struct(*fields), _CSV_OPTIONS)


def _unquote(piece: Column) -> Column:
    unescaped = replace(piece.substr(lit(2), length(piece) - 2), lit('""'), lit('"'))
    return when(piece.startswith('"'), unescaped).otherwise(piece)


def _field_pattern(data_type: DataType) -> str:
    if not isinstance(data_type, IntegralType | FractionalType):
        return _TEXT_PATTERN
    number_pattern = (
        _INTEGER_PATTERN if isinstance(data_type, IntegralType) else _DECIMAL_PATTERN
    )
    return f'(?:"(?:{number_pattern})?"|(?:{number_pattern})?)'
