"""Strict JSON decoding, entirely in the JVM.

``from_json`` alone cannot distinguish a corrupt payload from a sparse one: it returns partial
results for some malformed input and ignores anything after the first value. Here the payload is
wrapped in an array and followed by a sentinel, and is valid only if the parser reaches that
sentinel cleanly. The sentinel has a random name, so payload content cannot be mistaken for it.

``from_json`` also reformats numbers in string fields, lets numbers overflow to infinity, and keeps
the earlier value of a duplicate key if the later one has the wrong type. The few payloads that
may be affected are rewritten to avoid these cases and parsed again.
"""

import math
import secrets
from collections.abc import Callable, Iterator
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    exists,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    regexp_replace,
    size,
    struct,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import ArrayType, BooleanType, DataType, StructField, StructType

from tillstream.functions.binding import bind
from tillstream.schemas import DOUBLE, STRING, record

_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "trouble",
}

_SENTINEL = f"seal_{secrets.token_hex(6)}"
_ARRAY_PATTERN = r"(?s)\A[ \t\r\n]*+\[(.*)\][ \t\r\n]*+\z"
_EMPTY_ARRAY_PATTERN = r"\A[ \t\r\n]*+\[[ \t\r\n]*+\][ \t\r\n]*+\z"

# The subset of the JSON grammar needed to scan from one string or number value to the next.
_STRING_BODY_PATTERN = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'
_KEY_PATTERN = rf'"{_STRING_BODY_PATTERN}"\s*+:'
_NUMBER_PATTERN = r"(?:0|[1-9][0-9]{0,17}+)(?![0-9])(?:(\.)[0-9]++)?"
_NEXT_VALUE_PATTERN = rf'\G((?:[^"0-9]++|{_KEY_PATTERN})*+)(?:("){_STRING_BODY_PATTERN}"|{_NUMBER_PATTERN})'
# Keep the prefix, then emit "11", 11 or 1.1 using the value's captured quote or decimal point.
_PLACEHOLDER = r"$1$2\1$3\1$2"

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_MAX_NESTING_DEPTH = 8


def parse_object(payload: Column, schema: StructType) -> Column:
    """Parse the payload into a struct, or null unless it is exactly one UTF-8 JSON object.

    Undeclared fields are ignored. A missing or mistyped field is null and does not affect others.
    """

    def extract_single_object(with_sentinel: Column) -> Column:
        return when(
            size(with_sentinel) == 2, get(with_sentinel, 0).dropFields(_SENTINEL)
        )

    return _parse_with_sentinel(_decode_utf8(payload), schema, extract_single_object)


def parse_objects(payload: Column, schema: StructType) -> Column:
    """Like ``parse_object``, but return an array and also accept a JSON array of objects."""
    text = _decode_utf8(payload)
    is_array = text.rlike(_ARRAY_PATTERN)

    def extract_objects(with_sentinel: Column) -> Column:
        objects = transform(
            F.slice(with_sentinel, 1, size(with_sentinel) - 1),
            lambda o: o.dropFields(_SENTINEL),
        )
        return when(
            ((size(with_sentinel) == 2) | is_array) & forall(with_sentinel, isnotnull),
            objects,
        )

    parsed = _parse_with_sentinel(
        regexp_replace(text, _ARRAY_PATTERN, "$1"), schema, extract_objects
    )
    return coalesce(parsed, when(text.rlike(_EMPTY_ARRAY_PATTERN), array()))


def json_shape(payload: Column) -> Column:
    """Replace every string and number value in the payload with a placeholder of the same type.

    Payloads that differ only in their values get the same shape, so they can be counted together.
    Text from the first malformed value or 19-digit number onwards is left unchanged. A shape is
    therefore valid JSON if and only if its payload is.
    """
    return regexp_replace(_decode_utf8(payload), _NEXT_VALUE_PATTERN, _PLACEHOLDER)


def to_json_object(*fields: Column | str) -> Column:
    """Serialize the columns, in order, as a JSON object. Null fields are omitted at every depth."""
    return to_json(struct(*fields), {"ignoreNullFields": "true"})


def _decode_utf8(payload: Column) -> Column:
    return try_validate_utf8(payload.cast("string"))


def _parse_with_sentinel(
    elements: Column, schema: StructType, extract: Callable[[Column], Column]
) -> Column:
    """Parse comma-separated ``elements`` plus the sentinel, and apply ``extract`` to the array."""

    def parse(text: Column, fields: StructType) -> Column:
        wrapped = concat(
            lit(f'{{"{_SENTINEL}":['), text, lit(f',{{"{_SENTINEL}":true}}]}}')
        )
        element_schema = StructType([*fields, StructField(_SENTINEL, BooleanType())])
        envelope_schema = record(
            **{_SENTINEL: ArrayType(element_schema)}, trouble=STRING
        )
        return from_json(wrapped, envelope_schema, _JSON_OPTIONS)

    def unwrap(envelope: Column) -> Column:
        objects = envelope[_SENTINEL]
        is_corrupt = envelope["trouble"].isNotNull()
        has_sentinel = try_element_at(objects, lit(-1))[_SENTINEL]
        # A corrupt record means either a syntax error or just a type mismatch. To tell them apart,
        # only those few payloads are reparsed, with an empty schema that rules out mismatches.
        is_well_formed = ~is_corrupt | parse(elements, record())["trouble"].isNull()
        reparsed = _nullify_infinities(
            parse(_rewrite_string_fields(elements, schema), schema)[_SENTINEL],
            ArrayType(schema),
        )
        # The variant parser rejects duplicate keys.
        has_duplicate_keys = is_corrupt & try_parse_json(elements).isNull()
        needs_reparse = has_duplicate_keys | _has_ambiguous_numbers(
            objects, ArrayType(schema)
        )
        result = when(needs_reparse, reparsed).otherwise(objects)
        return when(has_sentinel & is_well_formed, bind(result, extract))

    return bind(parse(elements, schema), unwrap)


def _fields(data_type: DataType) -> Iterator[StructField]:
    """Recursively yield the fields of a data type."""
    for field in getattr(getattr(data_type, "elementType", data_type), "fields", []):
        yield field
        yield from _fields(field.dataType)


def _has_ambiguous_numbers(value: Column, data_type: DataType) -> Column:
    """Check for an infinity, or a string that may be a number reformatted by Spark."""
    if data_type == STRING:
        return (value < ":") & (
            value.contains(".") | value.isin("0", '"Infinity"', '"-Infinity"')
        )
    if data_type == DOUBLE:
        return F.abs(value) == math.inf
    if isinstance(data_type, ArrayType):
        return exists(
            value,
            lambda element: _has_ambiguous_numbers(element, data_type.elementType),
        )
    fields = getattr(data_type, "fields", [])
    return reduce(
        or_,
        (_has_ambiguous_numbers(value[f.name], f.dataType) for f in fields),
        lit(False),
    )


def _nullify_infinities(value: Column, data_type: DataType) -> Column:
    """Replace each number in ``value`` that overflows a double with null."""
    if data_type == DOUBLE:
        return when(F.abs(value) < math.inf, value)
    if not any(field.dataType == DOUBLE for field in _fields(data_type)):
        return value
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda element: _nullify_infinities(element, data_type.elementType)
        )
    cleaned = value
    for field in data_type:
        if any(
            nested.dataType == DOUBLE for nested in [field, *_fields(field.dataType)]
        ):
            quoted_name = "`{}`".format(field.name.replace("`", "``"))
            cleaned = cleaned.withField(
                quoted_name, _nullify_infinities(value[field.name], field.dataType)
            )
    return cleaned


def _rewrite_string_fields(text: Column, schema: StructType) -> Column:
    """Rewrite valid JSON to quote numbers in string fields and precede other fields with a null.

    The null is inserted as a duplicate key, so it resets any earlier value of that field.
    """
    string_names = {field.name for field in _fields(schema) if field.dataType == STRING}
    other_names = {field.name for field in _fields(schema) if field.dataType != STRING}
    string_key = _field_names_pattern(string_names - other_names)
    other_key = _field_names_pattern(other_names - string_names)

    # An object or array in a string field is kept as raw text, so its contents must not change.
    nested_pattern = "(?!)"
    for _ in range(_MAX_NESTING_DEPTH):
        nested_pattern = (
            rf'[\[{{](?:[^\[\]{{}}"]++|{_STRING_PATTERN}|{nested_pattern})*+[\]}}]'
        )

    def build_prefix_pattern(target: str) -> str:
        return rf'\G((?:{string_key}{nested_pattern}|(?!{target}){_STRING_PATTERN}|[^"]++)*+)'

    number_pattern = (
        build_prefix_pattern(f"{string_key}[-0-9]") + rf"({string_key})([-+.0-9eE]++)"
    )
    text = regexp_replace(text, number_pattern, '$1$2"$3"')
    return regexp_replace(
        text, f"{build_prefix_pattern(other_key)}({other_key})", "$1$2null,$2"
    )


def _field_names_pattern(names: set[str]) -> str:
    """Build a regex matching any of these JSON keys and its colon, allowing Unicode escapes."""
    alternatives = [
        "".join(rf"(?:\x{{{ord(char):x}}}|\\u(?i:{ord(char):04x}))" for char in name)
        for name in sorted(names)
    ]
    return rf'"(?:{"|".join(alternatives) or "(?!)"})"\s*+:\s*+'
