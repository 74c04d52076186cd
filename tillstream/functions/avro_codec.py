"""Avro serialization of flat records, using ``spark-avro`` if available and Arrow UDFs otherwise."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from importlib import resources

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    date_from_unix_date,
    lit,
    make_valid_utf8,
    struct,
    timestamp_micros,
    try_multiply,
    unix_date,
    unix_micros,
    unix_millis,
    when,
)
from pyspark.sql.avro import functions as spark_avro
from pyspark.sql.types import BinaryType, BooleanType, DataType, DecimalType, FloatType

from tillstream.functions import avro_binary
from tillstream.functions.avro_binary import Field
from tillstream.functions.binding import bind
from tillstream.schemas import DOUBLE, INT, LONG, STRING, record
from tillstream.storage.files import SharedPath

# Pickle the helper module by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(avro_binary)

_PLAIN_TYPES = {
    "string": STRING,
    "bytes": BinaryType(),
    "boolean": BooleanType(),
    "int": INT,
    "long": LONG,
    "float": FloatType(),
    "double": DOUBLE,
}
# Underlying primitive type of each logical type.
_CARRIERS = {
    "date": "int",
    "timestamp-millis": "long",
    "timestamp-micros": "long",
    "decimal": "bytes",
}
# (to epoch value, from epoch value) converters for each date and timestamp type.
_CLOCKS = {
    "date": (unix_date, date_from_unix_date),
    "timestamp-millis": (
        unix_millis,
        lambda millis: timestamp_micros(try_multiply(millis, lit(1000))),
    ),
    "timestamp-micros": (unix_micros, timestamp_micros),
}
_WIDENING = ["int", "long", "float", "double"]
_WHOLE = Field("is_whole_record", "boolean", None)


@dataclass(frozen=True)
class AvroSchema:
    """A flat Avro record schema in which each field is a single type or a union with null.

    Supports strings, bytes, booleans, numbers, dates, timestamps and bytes-backed decimals.
    """

    fields: tuple[Field, ...]
    defaults: dict[str, object]

    @classmethod
    def parse(cls, text: str) -> AvroSchema:
        spec = json.loads(text)
        if not isinstance(spec, dict) or spec.get("type") != "record":
            raise ValueError("an Avro schema must describe a record")
        fields = tuple(
            _parse_field(field["name"], field["type"]) for field in spec["fields"]
        )
        defaults = {f["name"]: f["default"] for f in spec["fields"] if "default" in f}
        return cls(fields, defaults)

    @classmethod
    def load(cls, path: SharedPath) -> AvroSchema:
        return cls.parse(path.read_text())

    @classmethod
    def bundled(cls, name: str = "flat_item") -> AvroSchema:
        """Load a schema from the package's ``avro`` directory."""
        return cls.parse(
            (resources.files("tillstream") / "avro" / f"{name}.avsc").read_text()
        )

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    def only(self, names: Sequence[str]) -> AvroSchema:
        """Return a reader schema projected to the given fields."""
        fields_by_name = {field.name: field for field in self.fields}
        return AvroSchema(tuple(fields_by_name[name] for name in names), self.defaults)

    def to_json(self) -> str:
        fields = [
            {"name": field.name, "type": _field_type_spec(field)}
            for field in self.fields
        ]
        for field in fields:
            if field["name"] in self.defaults:
                field["default"] = self.defaults[field["name"]]
        return json.dumps({"type": "record", "name": "Record", "fields": fields})


def has_spark_avro() -> bool:
    jvm_utils = getattr(SparkSession.active()._jvm, "org.apache.spark.util.Utils")
    return jvm_utils.classIsLoadable("org.apache.spark.sql.avro.AvroDataToCatalyst")


def from_avro(
    payload: Column, writer: AvroSchema, reader: AvroSchema | None = None
) -> Column:
    """Decode an Avro payload into a struct with the reader schema, or null if it is malformed.

    Fields are resolved by name. Numeric types may be widened, and fields missing from the writer
    schema use the reader's default. Incompatible schemas raise ``ValueError`` immediately.
    """
    reader = reader or writer
    writer_fields_by_name = {field.name: field for field in writer.fields}
    for field in reader.fields:
        _check_field_compatibility(field, writer_fields_by_name.get(field.name), reader)

    if has_spark_avro():
        # Spark decodes a malformed payload to all nulls, so add a sentinel field to mark valid ones.
        sentinel_schema = AvroSchema(
            (*reader.fields, _WHOLE), reader.defaults | {_WHOLE.name: True}
        )
        options = {"mode": "PERMISSIVE", "avroSchema": sentinel_schema.to_json()}
        decoded = spark_avro.from_avro(payload, writer.to_json(), options)
        return bind(
            decoded, lambda row: when(row[_WHOLE.name], row.dropFields(_WHOLE.name))
        )

    writer_fields = writer.fields
    selected_fields = [
        field for field in writer_fields if field.name in reader.names
    ] or writer_fields[:1]
    raw_types = {
        f.name: BinaryType() if f.kind == "string" else _physical_type(f)
        for f in selected_fields
    }

    @arrow_udf(record(**raw_types))
    def decode_avro(payloads: pa.Array) -> pa.Array:
        return avro_binary.decode(payloads, writer_fields, raw_types)

    decoded = decode_avro(payload)

    def resolve_field(field: Field) -> Column:
        value = (
            decoded[field.name]
            if field.name in writer_fields_by_name
            else _default_value_column(field, reader)
        )
        value = value.cast(_physical_type(field))
        if field.kind in _CLOCKS:
            value = _CLOCKS[field.kind][1](value)
        return (make_valid_utf8(value) if field.kind == "string" else value).alias(
            field.name
        )

    return when(decoded.isNotNull(), struct(*map(resolve_field, reader.fields)))


def to_avro(schema: AvroSchema) -> Column:
    """Encode the columns named in ``schema`` as an Avro binary record without a header."""
    fields = schema.fields

    def to_physical_column(field: Field) -> Column:
        value = (
            _CLOCKS[field.kind][0](field.name)
            if field.kind in _CLOCKS
            else col(field.name)
        )
        return value.cast(_physical_type(field)).alias(field.name)

    row = struct(*map(to_physical_column, fields))
    if has_spark_avro():
        return spark_avro.to_avro(row, schema.to_json())

    @arrow_udf(BinaryType())
    def encode_avro(records: pa.Array) -> pa.Array:
        return avro_binary.encode(records, fields)

    return encode_avro(row)


def _parse_field(name: str, spec: object) -> Field:
    avro_type, null_branch = spec, None
    if isinstance(spec, list) and len(spec) == 2 and "null" in spec:
        null_branch = spec.index("null")
        avro_type = spec[1 - null_branch]
    type_attrs = avro_type if isinstance(avro_type, dict) else {"type": avro_type}
    primitive_type = str(type_attrs.get("type"))
    logical_type = type_attrs.get("logicalType")
    if primitive_type not in _PLAIN_TYPES or type_attrs.get("precision", 0) > 38:
        raise ValueError(f"field {name} has the unsupported Avro type {spec}")
    # Per the Avro spec, an unknown logical type is read as its underlying primitive type.
    avro_type = (
        logical_type
        if _CARRIERS.get(logical_type) == primitive_type
        else primitive_type
    )
    return Field(
        name,
        avro_type,
        null_branch,
        type_attrs.get("precision", 0),
        type_attrs.get("scale", 0),
    )


def _field_type_spec(field: Field) -> object:
    spec = field.kind
    if field.kind in _CARRIERS:
        decimal_attrs = (
            {"precision": field.precision, "scale": field.scale}
            if field.precision
            else {}
        )
        spec = {
            "type": _CARRIERS[field.kind],
            "logicalType": field.kind,
        } | decimal_attrs
    return {None: spec, 0: ["null", spec], 1: [spec, "null"]}[field.null_branch]


def _physical_type(field: Field) -> DataType:
    if field.kind == "decimal":
        return DecimalType(field.precision, field.scale)
    return _PLAIN_TYPES[_CARRIERS.get(field.kind, field.kind)]


def _default_value_column(field: Field, reader: AvroSchema) -> Column:
    """Return the field's default as a literal. Bytes and decimal defaults are Latin-1 strings."""
    value = reader.defaults[field.name]
    if value is not None and field.kind in ("bytes", "decimal"):
        value = value.encode("latin-1")
        if field.kind == "decimal":
            value = f"{int.from_bytes(value, signed=True)}E-{field.scale}"
    return lit(value)


def _check_field_compatibility(
    field: Field, writer_field: Field | None, reader: AvroSchema
) -> None:
    if writer_field is None:
        if field.name not in reader.defaults:
            raise ValueError(f"the reader's new field {field.name} needs a default")
        return
    wider_types = (
        _WIDENING[_WIDENING.index(writer_field.kind) :]
        if writer_field.kind in _WIDENING
        else []
    )
    if field.kind != writer_field.kind and field.kind not in wider_types:
        raise ValueError(
            f"field {field.name} cannot change from {writer_field.kind} to {field.kind}"
        )
    if (field.precision, field.scale) != (writer_field.precision, writer_field.scale):
        raise ValueError(f"field {field.name} cannot change its precision or scale")
    if writer_field.null_branch is not None and field.null_branch is None:
        raise ValueError(
            f"field {field.name} may be null, which the reader does not allow"
        )
