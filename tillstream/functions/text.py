"""Helpers for string columns."""

from pyspark.sql import Column
from pyspark.sql.functions import col, explode, length, lit, lpad, right, split


def is_non_empty(column: str) -> Column:
    """Check that a string is neither null nor empty. Intended for filters: null yields null."""
    return col(column) != ""


def mask_text(text: Column, visible_chars: int = 4) -> Column:
    """Mask all but the last ``visible_chars`` code points with asterisks."""
    return lpad(right(text, lit(visible_chars)), length(text), lit("*"))


def explode_on_spaces(column: str) -> Column:
    """Split on single spaces and return one row per token, including empty tokens."""
    return explode(split(column, " "))
