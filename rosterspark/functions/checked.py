"""Validating transforms that raise on invalid values. Nulls pass through, and error messages omit the value."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lower, raise_error, regexp_replace, when

from rosterspark.functions.dates import birth_date
from rosterspark.functions.text import strip


def school_number(text: Column) -> Column:
    """Validate that the trimmed text consists of ASCII digits, and strip leading zeros."""
    digits = strip(text)
    raise_if_invalid = when(
        ~digits.rlike(r"\A[0-9]+\z"),
        raise_error("a school number is not made of digits"),
    )
    return raise_if_invalid.otherwise(regexp_replace(digits, r"\A0+(?=[0-9])", ""))


def email_address(text: Column) -> Column:
    """Validate that the text contains an ``@``, and lowercase it."""
    return when(
        ~text.contains("@"), raise_error("an email address has no @")
    ).otherwise(lower(text))


def iso_date(text: Column) -> Column:
    """Validate a date formatted as ``2012-03-14`` or ``14-Mar-2012``, and normalize it to an ISO 8601 string."""
    raise_if_not_null = when(
        text.isNotNull(), raise_error("a date is not a real day in a known layout")
    )
    return coalesce(birth_date(text).cast("string"), raise_if_not_null)
