"""Helpers for operators built entirely from native Spark expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, concat_ws, transform, zip_with


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once regardless of repeated references or Spark plan rewrites."""
    return transform(array(value), lambda bound: body(bound))[0]


def interleave(segments: Column, replacements: Column) -> Column:
    """Rejoin the ``segments`` of a split text, inserting ``replacements`` in place of the original separators."""
    return concat_ws(
        "",
        zip_with(
            segments, replacements, lambda left, right: concat_ws("", left, right)
        ),
    )
