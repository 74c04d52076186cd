"""Helpers for reusing an expensive expression while evaluating it only once per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), lambda bound: func(bound))[0]


def once(value: Column) -> Column:
    """Wrap ``value`` in a generator to block predicate pushdown through its projection.

    Catalyst pushes a filter below a projection by inlining the projected expression, which would
    decode every payload twice. It cannot inline a generator.
    """
    return explode(array(value))
