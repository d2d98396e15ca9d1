"""Lenient quoting rules for an input folder's extracts, which are often edited by hand.

A quote opens a quoted field only at the start of the field, so the one in ``O"Neil`` is literal. A quoted field may
contain delimiters, line breaks and doubled quotes, and text after its closing quote is literal. The regexes use
possessive quantifiers to avoid stack overflows on long fields, and behave the same in Java and Python.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

from rosterspark.functions.delimited import QUOTE

_QUOTED_TEXT = '(?:[^"]++|"")*+'
_QUOTED_FIELD = f'(?s)^"({_QUOTED_TEXT})"(.*)'


@dataclass(frozen=True)
class Quoting:
    """Quote-aware field and record parsing for a given ``delimiter``."""

    delimiter: str

    def fields(self, record: Column) -> Column:
        """Parse a record into an array of unquoted field values."""

        def unquote(field: Column) -> Column:
            quoted_text, suffix = (
                regexp_extract(field, _QUOTED_FIELD, group) for group in (1, 2)
            )
            value = concat(replace(quoted_text, lit(QUOTE * 2), lit(QUOTE)), suffix)
            return when(field.startswith(QUOTE), value).otherwise(field)

        raw_fields = regexp_extract_all(
            concat(record, lit(self.delimiter)), lit(self._delimited_field), 1
        )
        return when(record.contains(QUOTE), transform(raw_fields, unquote)).otherwise(
            split(record, self._escaped)
        )

    def opens(self, line: Column) -> Column:
        """Return whether a line that starts a record ends inside a quoted field."""
        return line.contains(QUOTE) & line.rlike(
            rf'\A(?:{self._delimited_field})*+"{_QUOTED_TEXT}\z'
        )

    def stays_open(self, line: Column) -> Column:
        """Return whether a line that starts inside a quoted field also ends inside one."""
        return ~line.contains(QUOTE) | self.opens(concat(lit(QUOTE), line))

    def first_record(self, text: str) -> str | None:
        """Return the first record in ``text``, or None if it is not terminated by a line ending."""
        match = re.match(rf"(?:{self._delimited_field})*+{self._field}(?=[\r\n])", text)
        return match and match[0]

    def values(self, record: str) -> list[str]:
        """Parse a single record, such as a header, in Python using the same rules as :meth:`fields`."""
        raw_fields = re.findall(self._delimited_field, record + self.delimiter)
        return [
            re.sub(
                _QUOTED_FIELD, lambda m: m[1].replace(QUOTE * 2, QUOTE) + m[2], field
            )
            for field in raw_fields
        ]

    @property
    def _escaped(self) -> str:
        return "\\" + self.delimiter

    @property
    def _field(self) -> str:
        return rf'(?:"{_QUOTED_TEXT}"|(?!"))[^{self._escaped}\r\n]*+'

    @property
    def _delimited_field(self) -> str:
        return f"({self._field}){self._escaped}"
