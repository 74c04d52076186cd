"""Tests for JSON decoding against a pure Python reference implementation.

All payloads are synthetic, and many are deliberately malformed.
"""

import json
import random

import pytest
from pyspark.sql.functions import array
from pyspark.sql.types import ArrayType, StructType

from tests.support import evaluate_expression
from tillstream.functions.json_codec import (
    to_json_object,
    json_shape,
    parse_object,
    parse_objects,
)
from tillstream.schemas import (
    DOUBLE,
    INT,
    INVOICE_SCHEMA,
    LONG,
    STRING,
    prune_schema,
    record,
)

SMALL_SCHEMA = record(name=STRING, count=INT)
SCALARS = [None, True, 0, -7, 2**31, 2**63, 4.0, 4.5, "", "12", "NaN", 'a"\\\n', "é😀"]


def by_hand(value, data_type):
    if value is None:
        return None
    if isinstance(data_type, StructType):
        if isinstance(value, dict):
            return {
                field.name: by_hand(value.get(field.name), field.dataType)
                for field in data_type
            }
    elif isinstance(data_type, ArrayType):
        if isinstance(value, list) and all(
            isinstance(element, dict | None) for element in value
        ):
            return [by_hand(element, data_type.elementType) for element in value]
    elif data_type == STRING and isinstance(value, str):
        # A JSON escape can produce an unpaired surrogate, which UTF-8 cannot encode.
        return value.encode(errors="replace").decode()
    elif data_type == STRING:
        # Spark serializes nested JSON compactly, escaping only non-BMP characters.
        compact_json = json.dumps(value, ensure_ascii=False, separators=(",", ":"))
        return compact_json.replace("😀", "\\uD83D\\uDE00")
    elif data_type == DOUBLE:
        return float(value) if type(value) in (int, float) else None
    elif type(value) is int:
        limit = 2**63 if data_type == LONG else 2**31
        return value if -limit <= value < limit else None
    return None


def reference_parse(payload: bytes, schema):
    try:
        return by_hand(json.loads(payload.decode()), schema)
    except ValueError:
        return None


def generate_json_value(rng, depth=2):
    json_type = (
        rng.choice(["scalar", "scalar", "list", "object"]) if depth else "scalar"
    )
    if json_type == "scalar":
        return rng.choice(SCALARS)
    values = [generate_json_value(rng, depth - 1) for _ in range(rng.randrange(3))]
    keys = rng.sample(["StoreID", "ItemQty", "City", "storeid", "x"], len(values))
    return values if json_type == "list" else dict(zip(keys, values))


def generate_value_for_type(rng, data_type):
    """Generate a random value that usually matches the structure of ``data_type``."""
    if rng.random() < 0.15:
        return generate_json_value(rng)
    if isinstance(data_type, StructType):
        fields = rng.sample(data_type.fields, rng.randrange(len(data_type) + 1))
        return {
            field.name: generate_value_for_type(rng, field.dataType) for field in fields
        }
    if isinstance(data_type, ArrayType):
        return [
            generate_value_for_type(rng, data_type.elementType)
            for _ in range(rng.randrange(4))
        ]
    return rng.choice(SCALARS)


def generate_payloads(count: int) -> list[bytes]:
    rng, payloads = random.Random(5), []
    for _ in range(count):
        dump_options = {
            "ensure_ascii": rng.random() < 0.5,
            "indent": rng.choice([None, 1]),
        }
        payload = json.dumps(
            generate_value_for_type(rng, INVOICE_SCHEMA), **dump_options
        ).encode()
        position = rng.randrange(len(payload))
        extra_byte = rng.choice([b'"', b"}", b"]", b",", b":", b"{", b"\xff"])
        corrupted = [
            payload[:position],
            payload + extra_byte,
            payload[:position] + extra_byte + payload[position:],
        ]
        payloads.append(payload if rng.random() < 0.7 else rng.choice(corrupted))
    return payloads


def test_random_invoices_match_reference_parser(spark):
    payloads = generate_payloads(4000)
    decoded = evaluate_expression(
        spark, payloads, "binary", lambda value: parse_object(value, INVOICE_SCHEMA)
    )
    for payload, actual in zip(payloads, decoded, strict=True):
        assert actual == reference_parse(payload, INVOICE_SCHEMA), payload


def test_parse_object_returns_null_unless_input_is_one_valid_object(spark):
    texts = [
        None,
        "",
        " ",
        "null",
        "7",
        "[]",
        "[{}]",
        "{} {}",
        "{},{}",
        "{}x",
        "{'name':'a'}",
    ]
    texts += [
        '{"count":NaN}',
        '{"count":01}',
        '{"name":"a",}',
        '{"name":"\t"}',
        "{}],[{}",
    ]
    texts += [
        '{},{"seal":true}]} posing as the end',
        '{}],"seal":[{}',
        '{},{}],"other":[{}',
    ]
    decoded = evaluate_expression(
        spark, texts, "string", lambda value: parse_object(value, SMALL_SCHEMA)
    )
    assert dict(zip(texts, decoded)) == dict.fromkeys(texts)


def test_duplicate_key_uses_last_value(spark):
    texts = [
        '{"count":1,"count":2}',
        '{"count":1,"count":null}',
        '{"count":"x","count":3}',
    ]
    counts = evaluate_expression(
        spark, texts, "string", lambda value: parse_object(value, SMALL_SCHEMA)["count"]
    )
    assert counts == [2, None, 3]


def test_duplicate_key_with_wrong_type_overrides_earlier_value_with_null(spark):
    texts = ['{"count":1,"count":"x"}', r'{"count":1, "count" : 1.5}']
    counts = evaluate_expression(
        spark, texts, "string", lambda value: parse_object(value, SMALL_SCHEMA)["count"]
    )
    assert counts == [None, None]


def test_duplicate_keys_are_resolved_per_nesting_level(spark):
    text = """{"TotalAmount":5,"TotalAmount":"x","StoreID":{"ItemQty":1},"CGST":1e999,"SGST":1e308,
        "InvoiceLineItems":[{"ItemQty":1,"ItemQty":[2],"ItemCode":1.10,"ItemPrice":-1e400},null]}"""
    fields = [
        "StoreID",
        "TotalAmount",
        "CGST",
        "SGST",
        "ItemCode",
        "ItemPrice",
        "ItemQty",
    ]
    schema = prune_schema(INVOICE_SCHEMA, fields)
    (invoice,) = evaluate_expression(
        spark, [text], "string", lambda value: parse_object(value, schema)
    )
    expected_items = [{"ItemCode": "1.10", "ItemPrice": None, "ItemQty": None}, None]
    assert list(invoice.values()) == [
        '{"ItemQty":1}',
        None,
        None,
        1e308,
        expected_items,
    ]


def test_number_in_string_field_preserves_original_text(spark):
    numbers = [
        "1.50",
        "1e3",
        "12345678.5",
        "-0",
        "0",
        "0.00001",
        "1E+999",
        "12345",
        "1" * 30,
    ]
    texts = [
        f'{{"other":"name\\":1.0","name" : {number},"count":2}}' for number in numbers
    ]
    decoded = evaluate_expression(
        spark, texts, "string", lambda value: parse_object(value, SMALL_SCHEMA)
    )
    assert decoded == [{"name": number, "count": 2} for number in numbers]


def test_json_shape_preserves_types_and_validity(spark):
    def infer_types(value):
        if isinstance(value, dict):
            return {key: infer_types(child) for key, child in value.items()}
        if isinstance(value, list):
            return [*map(infer_types, value)]
        return type(value), type(value) is int and value >= 2**63

    def infer_payload_types(payload):
        try:
            return infer_types(json.loads(payload.decode()))
        except ValueError:
            return "malformed"

    payloads = generate_payloads(4000) + [
        b"[01]",
        b"[1.]",
        b"[1-2]",
        b"[1e05,2]",
        b'[":",1]',
    ]
    for payload, shape in zip(
        payloads, evaluate_expression(spark, payloads, "binary", json_shape)
    ):
        assert infer_payload_types((shape or "").encode()) == infer_payload_types(
            payload
        ), payload


def test_json_shape_is_equal_for_payloads_differing_only_in_values(spark):
    texts = ['{"a1":"x","b":[7,0.25]}', r'{"a1":"\"9\":","b":[123,10.0]}']
    assert (
        evaluate_expression(spark, texts, "string", json_shape)
        == ['{"a1":"11","b":[11,1.1]}'] * 2
    )


def test_parse_objects_accepts_single_object_or_array_of_objects(spark):
    texts = [
        '{"count":1}',
        ' [{"count":1},{"count":"x"}]',
        "[]",
        '[{"count":1},2]',
        "[{}],[{}]",
    ]
    counts = evaluate_expression(
        spark,
        texts,
        "string",
        lambda value: parse_objects(value, SMALL_SCHEMA)["count"],
    )
    assert counts == [[1], [1, None], [], None, None]


def test_encoding_omits_null_fields_but_keeps_null_array_elements(spark):
    def encode(value):
        return to_json_object(value.alias("a"), array(value).alias("b"))

    assert evaluate_expression(spark, [None, 1], "int", encode) == [
        '{"b":[null]}',
        '{"a":1,"b":[1]}',
    ]


@pytest.mark.parametrize(
    ("names", "expected"),
    [
        (["StoreID", "Unknown"], "struct<StoreID:string>"),
        (["City"], "struct<DeliveryAddress:struct<City:string>>"),
        (["ItemQty"], "struct<InvoiceLineItems:array<struct<ItemQty:int>>>"),
    ],
)
def test_prune_schema_keeps_parents_of_nested_fields(names, expected):
    assert prune_schema(INVOICE_SCHEMA, names).simpleString() == expected
