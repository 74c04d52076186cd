"""Schema inference for JSON payloads, and drift detection against a declared schema."""

from collections.abc import Callable, Collection, Iterator
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_remove,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    forall,
    lit,
    size,
    substring_index,
    when,
)
from pyspark.sql.types import ArrayType, BooleanType, DataType, StructType

from tillstream.functions import json_profile
from tillstream.functions.clock import utc_date
from tillstream.functions.json_codec import json_shape
from tillstream.schemas import DOUBLE, INT, LONG, STRING, record

# Pickle the helper module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(json_profile)

_MAX_NAME_SENTINEL = "\U0010ffff" * 4
_SCALAR_TYPES = {
    "string": STRING,
    "bigint": LONG,
    "double": DOUBLE,
    "boolean": BooleanType(),
}
_COMPATIBLE_JSON_TYPES = {
    "string": ["string"],
    "integer": ["integer"],
    "long": ["integer"],
    "double": ["integer", "decimal"],
    "struct": ["object"],
    "array": ["array"],
}


def infer_field_types(df: DataFrame, payload_col: str) -> DataFrame:
    """Infer the narrowest type of each field in payloads that are JSON objects or arrays of them.

    Unlike Spark's own inference, this skips malformed JSON, types empty strings as strings and
    keeps empty objects. A field with mixed types becomes a string and loses its nested fields.
    """
    counts = _count_fields(df, payload_col, lit(0), True, json_profile.any_field)
    path = array_join("names", ".")
    fields = (
        counts.groupBy("names")
        .agg(collect_set("kind").alias("kinds"))
        .withColumns({"field_path": path, "root": substring_index(path, ".", 1)})
    )

    # A name containing a dot can collide with the path of a nested field. Treat both as one field.
    root_window = Window.partitionBy("root")
    kinds = col("kinds")
    path_kinds = collect_list(kinds).over(
        root_window.orderBy("field_path").rangeBetween(0, 0)
    )
    fields = fields.withColumn("kinds", array_remove(flatten(path_kinds), "null"))

    def has_only_kinds(*allowed: str) -> Column:
        return (size(kinds) > 0) & forall(kinds, lambda kind: kind.isin(*allowed))

    field_type = (
        when(has_only_kinds("integer"), "bigint")
        .when(has_only_kinds("integer", "huge integer", "decimal"), "double")
        .when(has_only_kinds("boolean"), "boolean")
        .when(has_only_kinds("object"), "struct")
        .when(has_only_kinds("array"), "array")
        .otherwise("string")
    )
    # When sorted by name, nested fields directly follow their parent.
    subtree_end = when(
        col("field_type") == "string", array_append("names", _MAX_NAME_SENTINEL)
    )
    preceding_window = root_window.orderBy("names").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        fields.withColumn("field_type", field_type)
        .withColumn("hidden_up_to", F.max(subtree_end).over(preceding_window))
        .filter("hidden_up_to IS NULL OR hidden_up_to < names")
        .groupBy("root", "field_path", "field_type")
        .agg(collect_list("names").alias("routes"))
        .drop("root")
    )


def build_schema(field_types: DataFrame, columns: Collection[str]) -> StructType:
    """Build a schema of the top-level ``columns`` in ``infer_field_types`` output, sorted by name."""
    fields = field_types.select(explode("routes").alias("names"), "field_type")
    rows = fields.filter(col("names")[0].isin(list(columns))).collect()
    children: dict[tuple[str, ...], dict[str, str]] = {}
    for names, field_type in sorted(rows):
        children.setdefault(tuple(names[:-1]), {})[names[-1]] = field_type

    def build_type(path: tuple[str, ...], field_type: str) -> DataType:
        if field_type == "array":
            return ArrayType(
                build_type(path, "struct" if path in children else "string")
            )
        if field_type == "struct":
            child_types = children.get(path, {})
            return record(
                **{
                    name: build_type((*path, name), kind)
                    for name, kind in child_types.items()
                }
            )
        return _SCALAR_TYPES[field_type]

    return build_type((), "struct")


def apply_declared_types(inferred: DataType | None, declared: DataType) -> DataType:
    """Merge the declared fields into an inferred schema, with declared types taking precedence.

    Otherwise a single bad record would permanently turn a numeric column into a string. Integers
    are widened to 64 bits to match schema inference.
    """
    if isinstance(declared, ArrayType):
        return ArrayType(
            apply_declared_types(
                getattr(inferred, "elementType", None), declared.elementType
            )
        )
    if isinstance(declared, StructType):
        inferred_types = {
            field.name: field.dataType for field in getattr(inferred, "fields", [])
        }
        return record(
            **inferred_types
            | {
                f.name: apply_declared_types(inferred_types.get(f.name), f.dataType)
                for f in declared
            }
        )
    return LONG if declared == INT else declared


def detect_schema_drift(records: DataFrame, declared: StructType) -> DataFrame:
    """Count the records per day and field where the field is undeclared or has an incompatible type."""
    declared_objects = dict(_iter_declared_objects(declared, (), ()))
    declared_paths = [
        ".".join((*names, name))
        for (names, _), fields in declared_objects.items()
        for name in fields
    ]
    judge = partial(json_profile.drifting_field, declared=declared_objects)
    path = col("names")[0]
    return (
        _count_fields(records, "msg_value", utc_date("appended_at"), False, judge)
        .groupBy(
            col("label").alias("arrival_date"),
            path.alias("field_path"),
            col("kind").alias("json_kind"),
            path.isin(declared_paths).alias("declared"),
        )
        .agg(F.sum("payloads").alias("records"))
    )


def _count_fields(
    df: DataFrame, payload_col: str, label: Column, lists: bool, judge: Callable
) -> DataFrame:
    """Count payloads per label, field and JSON type.

    Spark reduces each payload to its shape first, so Python only parses distinct shapes.
    """
    shapes = df.select(
        label.alias("label"), json_shape(col(payload_col)).alias("shape")
    )
    label_type = shapes.schema["label"].dataType
    output_schema = record(
        label=label_type, names=ArrayType(STRING), kind=STRING, payloads=LONG
    )
    return shapes.mapInArrow(
        partial(json_profile.count_fields, lists=lists, judge=judge), output_schema
    )


def _iter_declared_objects(
    schema: StructType, names: tuple, parent_kinds: tuple
) -> Iterator[tuple]:
    """Yield each object's path (names and JSON types) and the JSON types its fields accept."""
    compatible_kinds = {
        field.name: _COMPATIBLE_JSON_TYPES[field.dataType.typeName()]
        for field in schema
    }
    yield (names, parent_kinds), compatible_kinds
    for field in schema:
        inner_type = getattr(field.dataType, "elementType", field.dataType)
        if isinstance(inner_type, StructType):
            child_path = (*names, field.name), (
                *parent_kinds,
                *compatible_kinds[field.name],
            )
            yield from _iter_declared_objects(inner_type, *child_path)
