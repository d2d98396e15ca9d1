"""Encode dates as numbers to permute for format-preserving pseudonymization.

All formats share one encoding, so a date maps to the same pseudonym however it is written.

A pseudonym stays within the original's *day class*, so it can be rendered in the same format: a single-digit field
stays single-digit, a day that could be read as a month stays ambiguous, and May, which has no abbreviation, stays May.
Within a class, dates are indexed by their month-day code and then by year. The index is split into two mixed-radix
digits, whose radices multiply to the number of dates in the class.
"""

import calendar
import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    coalesce,
    concat_ws,
    floor,
    length,
    lit,
    lpad,
    nullifzero,
    regexp_extract_all,
    split,
    substring,
    transform,
    when,
    zip_with,
)

from rosterspark.llm.expressions import interleave, let
from rosterspark.llm.feistel import mixed_radix
from rosterspark.llm.ordering import numbers

MONTHS = "January February March April May June July August September October November December".split()
MONTH_ABBREVIATIONS = [name[:3] for name in MONTHS]
YEARS = range(1900, 2100)

_LEAP_YEARS = range(1904, 2100, 4)
_LEAP_DAY = 229
_FIELD_PATTERN = "[0-9A-Za-z]+"
_DAY_CLASSES = [
    sorted(
        (
            100 * month + day
            for month in months
            for day in days
            if day <= calendar.monthrange(2000, month)[1]
        ),
        key=lambda code: code == _LEAP_DAY,
    )
    for months in ((1, 2, 3, 4, 6, 7, 8, 9), (5,), (10, 11, 12))
    for days in (range(1, 10), range(10, 13), range(13, 32))
]


def parse_date(order: str, match: Column) -> Column:
    """Encode a date with a field ``order`` such as ``dmy`` as a mixed-radix number, or null if it is invalid."""

    def encode_date(year: Column, code: Column, day_class: Column) -> Column:
        year_index = when(
            code == _LEAP_DAY, floor((year - _LEAP_YEARS[0]) / 4)
        ).otherwise(year - YEARS[0])
        index = (array_position(_codes()[day_class], code) - 1) * len(
            YEARS
        ) + year_index
        radices = _day_class_radices()[day_class]
        digits = array(floor(index / radices[1]), index % radices[1]).cast("array<int>")
        return mixed_radix(
            year.between(YEARS[0], YEARS[-1]), digits, radices, day_class.cast("string")
        )

    return _with_parsed_date(order, match, encode_date)


def render_date(order: str, match: Column, digits: Column) -> Column:
    """Decode ``digits`` to a date in the day class of ``match`` and render it in the same format."""

    def format_field(original: Column, value: Column) -> Column:
        month_names = when(length(original) > 3, lit(MONTHS)).otherwise(
            lit(MONTH_ABBREVIATIONS)
        )
        return when(
            original < "A", lpad(value.cast("string"), length(original), "0")
        ).otherwise(month_names[value - 1])

    def format_date(code: Column, year_index: Column) -> Column:
        year = when(code == _LEAP_DAY, _LEAP_YEARS[0] + 4 * year_index).otherwise(
            YEARS[0] + year_index
        )
        values = {"y": year, "m": floor(code / 100), "d": code % 100}
        return interleave(
            split(match, _FIELD_PATTERN),
            zip_with(
                _extract_date_fields(match),
                array(*map(values.get, order)),
                format_field,
            ),
        )

    def decode_date(_year: Column, _code: Column, day_class: Column) -> Column:
        index = digits[0] * _day_class_radices()[day_class][1] + digits[1]
        return let(
            _codes()[day_class][floor(index / len(YEARS))],
            lambda code: format_date(code, index % len(YEARS)),
        )

    return _with_parsed_date(order, match, decode_date)


def _with_parsed_date(
    order: str, match: Column, callback: Callable[[Column, Column, Column], Column]
) -> Column:
    """Parse ``match`` and return ``callback(year, code, day_class)``. All three are null for an invalid date."""
    year, month, day = (
        _extract_date_fields(match)[order.index(field)] for field in "ymd"
    )
    month = coalesce(
        month.try_cast("int"),
        array_position(lit(MONTH_ABBREVIATIONS), substring(month, 1, 3)),
    )

    def apply_callback(date: Column) -> Column:
        code = 100 * F.month(date) + F.day(date)
        class_position = array_position(
            transform(_codes(), lambda codes: array_contains(codes, code)), True
        )
        return let(
            nullifzero(class_position) - 1,
            lambda day_class: callback(F.year(date), code, day_class),
        )

    return let(concat_ws("-", year, month, day).try_cast("date"), apply_callback)


def _extract_date_fields(match: Column) -> Column:
    return regexp_extract_all(match, lit(_FIELD_PATTERN), 0)


def _codes() -> Column:
    return array(*map(numbers, _DAY_CLASSES))


def _day_class_radices() -> Column:
    def compute_radices(codes: list[int]) -> list[int]:
        num_dates = sum(
            len(_LEAP_YEARS if code == _LEAP_DAY else YEARS) for code in codes
        )
        smaller_radix = max(
            factor
            for factor in range(1, math.isqrt(num_dates) + 1)
            if num_dates % factor == 0
        )
        return [smaller_radix, num_dates // smaller_radix]

    return lit(list(map(compute_radices, _DAY_CLASSES)))
