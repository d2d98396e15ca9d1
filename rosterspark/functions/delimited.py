"""Column expressions for parsing delimited text extracts.

Every double quote opens or closes a quoted span; delimiters and line breaks inside a span are treated as
data. The delimiter is a column, so files with different dialects can be parsed in one pass. The patterns
use possessive quantifiers to avoid backtracking and stack overflows on long fields.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    contains,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    when,
)

from rosterspark.functions.text import ColumnOrName, strip

# Supported delimiters in tie-breaking order. The first is the default.
DELIMITERS: Mapping[str, str] = {
    "comma": ",",
    "tab": "\t",
    "semicolon": ";",
    "pipe": "|",
}
DEFAULT_DELIMITER = ","

UTF_8 = "UTF-8"
LATIN_1 = "ISO-8859-1"

QUOTE = '"'
QUOTED_SPAN = '"[^"]*+"'
_RECORD_PATTERN = rf'(?:[^"\r\n]++|{QUOTED_SPAN}|\r(?!\n))++'


def occurrences(text: ColumnOrName, character: Column) -> Column:
    """Count the occurrences of an ASCII character in the text."""
    return octet_length(text) - octet_length(replace(text, character))


def has_unclosed_quote(text: ColumnOrName) -> Column:
    """Return whether the text contains an odd number of double quotes."""
    return occurrences(text, lit(QUOTE)) % 2 == 1


def split_records(text: ColumnOrName) -> Column:
    """Split file contents into an array of records, dropping line endings and empty records."""
    return regexp_extract_all(text, lit(_RECORD_PATTERN), 0)


def field_count(record: Column, delimiter: Column) -> Column:
    """Count the fields in a record without splitting it."""
    unquoted_text = when(
        _has_quotes(record), regexp_replace(record, QUOTED_SPAN, "")
    ).otherwise(record)
    return occurrences(unquoted_text, delimiter) + 1


def split_fields(record: ColumnOrName, delimiter: Column) -> Column:
    """Split a record into an array of fields, removing enclosing quotes and unescaping doubled quotes."""
    escaped_delimiter = concat(lit("\\"), delimiter)
    field_pattern = concat(
        lit('((?:[^"'),
        escaped_delimiter,
        lit(f"]++|{QUOTED_SPAN})*+)"),
        escaped_delimiter,
    )
    quote_aware_fields = transform(
        regexp_extract_all(concat(record, delimiter), field_pattern, 1), _unquote
    )
    return when(_has_quotes(record), quote_aware_fields).otherwise(
        split(record, escaped_delimiter)
    )


def parse_header(header: ColumnOrName, delimiter: Column) -> Column:
    """Parse a header record into an array of trimmed, lowercase column names."""
    return transform(split_fields(header, delimiter), lambda name: lower(strip(name)))


def find_delimiter_candidates(header: Column) -> Column:
    """Return an array of the delimiters found in a header record, in priority order."""
    delimiters = array(*map(lit, DELIMITERS.values()))
    return F.filter(delimiters, lambda delimiter: field_count(header, delimiter) > 1)


def _has_quotes(record: ColumnOrName) -> Column:
    return contains(record, lit(QUOTE))


def _unquote(field: Column) -> Column:
    unquoted = replace(
        substring(field, 2, length(field) - 2), lit(QUOTE * 2), lit(QUOTE)
    )
    return when(field.like(f"{QUOTE}%{QUOTE}"), unquoted).otherwise(field)
