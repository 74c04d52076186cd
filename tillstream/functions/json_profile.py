"""Profiling of field paths and types in JSON payloads with an unknown schema.

This module runs on executors and therefore imports nothing from the package.
"""

import json
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import lru_cache

import pyarrow as pa

_KINDS = {
    type(None): "null",
    bool: "boolean",
    int: "integer",
    float: "decimal",
    str: "string",
    dict: "object",
    list: "array",
}

# A field's path, the JSON types of its ancestors, and the JSON type of its value.
Field = tuple[tuple[str, ...], tuple[str, ...], str]
Finding = tuple[tuple[str, ...], str]


def count_fields(
    batches: Iterable[pa.RecordBatch],
    lists: bool,
    judge: Callable[[Field], Finding | None],
) -> Iterator[pa.RecordBatch]:
    """Aggregate (label, shape) rows into partial counts by (label, names, kind).

    ``judge`` maps a field to the path and type to count it under, or to None to skip it. A payload
    counts once per finding, and only if it is a JSON object or, with ``lists``, an array of objects.
    """
    decoder = json.JSONDecoder(parse_constant=_reject_constant)

    @lru_cache(maxsize=4096)
    def get_findings(shape: str | None) -> set[Finding]:
        return set(map(judge, _fields(decoder, shape, lists))) - {None}

    for batch in batches:
        shape_counts = (
            pa.table(batch)
            .group_by(["label", "shape"], False)
            .aggregate([([], "count_all")])
        )
        counts = Counter()
        for label, shape, payload_count in zip(
            *(column.to_pylist() for column in shape_counts.columns)
        ):
            for path, json_type in get_findings(shape):
                counts[label, path, json_type] += payload_count
        if counts:
            columns = [*zip(*counts), list(counts.values())]
            arrow_types = [
                batch.schema[0].type,
                pa.list_(pa.string()),
                pa.string(),
                pa.int64(),
            ]
            yield pa.record_batch(
                [
                    pa.array(column, arrow_type)
                    for column, arrow_type in zip(columns, arrow_types)
                ],
                names=["label", "names", "kind", "payloads"],
            )


def any_field(field: Field) -> Finding:
    return field[0], field[2]


def drifting_field(
    field: Field, declared: Mapping[tuple, Mapping[str, list]]
) -> Finding | None:
    """Return a field's dotted path and type if it violates its parent object's declared schema.

    ``declared`` maps an object's path and the types along it to the allowed types of its fields.
    """
    path, parent_types, json_type = field
    allowed_types = declared.get((path[:-1], parent_types))
    json_type = json_type.removeprefix("huge ")
    if (
        allowed_types is None
        or json_type == "null"
        or json_type in allowed_types.get(path[-1], ())
    ):
        return None
    return (".".join(path),), json_type


def _fields(decoder: json.JSONDecoder, shape: str | None, lists: bool) -> set[Field]:
    fields = set()
    try:
        value = decoder.decode(shape or "")
        objects = value if lists and isinstance(value, list) else [value]
        if all(isinstance(obj, dict) for obj in objects):
            _collect_field_types(objects, ((), ()), fields)
    except (ValueError, RecursionError):
        return set()
    return fields


def _collect_field_types(value: object, route: tuple, fields: set) -> None:
    if isinstance(value, list):
        for element in value:
            _collect_field_types(element, route, fields)
    elif isinstance(value, dict):
        for name, child in value.items():
            path = (*route[0], _sanitise_surrogates(name))
            json_type = _KINDS[type(child)]
            if json_type in ("object", "array"):
                _collect_field_types(child, (path, (*route[1], json_type)), fields)
            elif json_type == "integer" and not -(2**63) <= child < 2**63:
                json_type = "huge integer"
            fields.add((path, route[1], json_type))


def _sanitise_surrogates(name: str) -> str:
    """Replace unpaired surrogates, which JSON escapes can produce but UTF-8 cannot encode."""
    return name.encode(errors="replace").decode()


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")
