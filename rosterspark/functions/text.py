"""Column expressions for trimming, blank checks and truncation of manually entered text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    isnotnull,
    least,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    substr,
    substring,
    when,
)

ColumnOrName = Column | str

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

MAX_NAME_LENGTH = 100
ELLIPSIS = "..."

_DECIMAL_NUMBER = r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def strip(text: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace. ``F.trim`` would leave tabs and non-breaking spaces."""
    text = as_column(text)
    return when(_is_unpadded_ascii(text), text).otherwise(_trim_whitespace(text))


def clean(text: ColumnOrName) -> Column:
    """Trim the text, returning null if it is blank."""
    text = as_column(text)
    return when(_is_unpadded_ascii(text), text).otherwise(
        nullif(_trim_whitespace(text), lit(""))
    )


def folded(text: ColumnOrName) -> Column:
    """Trim and lowercase the text, returning null if it is blank."""
    return lower(clean(text))


def is_present(text: ColumnOrName) -> Column:
    """Return whether the text contains a non-whitespace character. Never null."""
    return isnotnull(clean(text))


def if_present(text: ColumnOrName) -> Column:
    """Return the untrimmed text, or null if it is blank."""
    return when(is_present(text), as_column(text))


def is_yes(flag: ColumnOrName) -> Column:
    """Return whether the trimmed flag is ``Y`` or ``y``. Never null."""
    return coalesce(strip(flag).isin("y", "Y"), lit(False))


def enclose(prefix: str, text: ColumnOrName, suffix: str) -> Column:
    """Add a prefix and suffix to the text. Nulls propagate, so ``concat_ws`` skips the whole value."""
    return concat(lit(prefix), text, lit(suffix))


def truncate_text(text: ColumnOrName, max_length: int = MAX_NAME_LENGTH) -> Column:
    """Truncate to at most ``max_length`` code points, including the ellipsis, breaking at a space if possible."""
    prefix = substring(text, 1, max_length - len(ELLIPSIS))
    truncated = concat(regexp_replace(prefix, r" [^ ]*\z", ""), lit(ELLIPSIS))
    return when(length(text) > max_length, truncated).otherwise(as_column(text))


def to_number(text: ColumnOrName, default: float = 0.0) -> Column:
    """Parse a decimal string as a double, falling back to ``default``.

    A plain cast would also accept ``1d`` and ``0x1p3``.
    """
    numeric_text = regexp_extract(strip(text), _DECIMAL_NUMBER, 0)
    return coalesce(numeric_text.try_cast("double"), lit(default))


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``. An existing ``Column`` is returned unchanged."""
    return col(column) if isinstance(column, str) else column


def _trim_whitespace(text: Column) -> Column:
    return btrim(text, lit(WHITE_SPACE))


def _is_unpadded_ascii(text: Column) -> Column:
    """Return whether the text is ASCII with no leading or trailing whitespace.

    This fast path lets nearly all IDs skip the trim over 25 whitespace characters, which is ten times slower.
    Only ASCII text has a character at the position of its last byte, and all ASCII whitespace sorts before '!'.
    """
    return least(text, substr(text, octet_length(text))) >= "!"
