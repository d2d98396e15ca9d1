"""Text templates with named column slots, such as ``{student number:0>8}@example.org``."""

import re
from collections.abc import Callable
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    greatest,
    length,
    lit,
    lpad,
    rpad,
    shiftright,
    substring,
)

_FORMAT_SPEC_PATTERN = re.compile(
    r"(?:(?P<fill>.)?(?P<align>[<>^]))?(?P<zeros>0)?(?P<width>\d+)?(?:\.(?P<length>\d+))?[sd]?",
    re.DOTALL,
)


def extract_placeholders(template: str) -> list[str]:
    """Return the placeholder names in a template."""
    return [
        placeholder
        for _, placeholder, _, _ in Formatter().parse(template)
        if placeholder is not None
    ]


def render_template(template: str, resolve_column: Callable[[str], Column]) -> Column:
    """Replace each placeholder with its column value. Return null if any value is null.

    Format specs support truncation (``:.1``) and padding (``:0>10``, ``:_<5``, ``:*^7``, ``:08``).
    """
    parts = []
    for literal, placeholder, format_spec, _ in Formatter().parse(template):
        parts.append(lit(literal))
        if placeholder is not None:
            parts.append(_apply_format_spec(resolve_column(placeholder), format_spec))
    return concat(*parts)


def _apply_format_spec(value: Column, format_spec: str) -> Column:
    spec = _FORMAT_SPEC_PATTERN.fullmatch(format_spec)
    if spec is None:
        raise ValueError(f"A template slot cannot be formatted as {format_spec!r}")
    if spec["length"]:
        value = substring(value, 1, int(spec["length"]))
    if not spec["width"]:
        return value

    fill = spec["fill"] or spec["zeros"] or " "
    align = spec["align"] or (">" if spec["zeros"] else "<")
    width = greatest(length(value), lit(int(spec["width"])))
    if align == ">":
        return lpad(value, width, fill)
    if align == "^":
        value = lpad(value, shiftright(width + length(value), 1), fill)
    return rpad(value, width, fill)
