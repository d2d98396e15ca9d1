"""Source records whose columns are accessed by the header names used in profiles.

Headers are normalized to trimmed, lowercase, space-separated words, e.g. ``student number``. Many rules depend on
which headers a file has. Expressing that check as a Column lets the same rule apply both to a single table, where
Spark constant-folds it, and to thousands of uploaded files that each have their own schema.
"""

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, when

# Header aliases for table columns, in addition to the default header (the column name with spaces for underscores).
_TABLE_HEADERS: Mapping[str, str] = {
    "day_code": "day",
    "period_code": "period",
    "student_id": "student number",
    "last_name": "surname",
}


class Extract:
    """String records in ``rows``, whose ``row_no`` gives the file order. ``names`` maps headers to column names."""

    def __init__(self, df: DataFrame, names: Mapping[str, str]) -> None:
        self.rows = df
        self.names = names

    @classmethod
    def of(cls, table: DataFrame) -> "Extract":
        """Create an extract from a table of string columns and ``row_no``, deriving headers from the column names."""
        if "row_no" not in table.columns:
            raise ValueError(
                "An extract table needs a row_no column that says which record comes first"
            )
        names: dict[str, str] = {}
        for name in table.columns:
            names.setdefault(name.strip().lower().replace("_", " "), name)
        for name in _TABLE_HEADERS.keys() & set(table.columns):
            names.setdefault(_TABLE_HEADERS[name], name)
        return cls(table, names)

    @classmethod
    def absent(cls, spark: SparkSession) -> "Extract":
        """Create an extract with no headers or records to represent a missing or unreadable source."""
        return cls(spark.range(0).toDF("row_no").limit(0), {})

    @cached_property
    def is_empty(self) -> bool:
        """Whether the extract has no records."""
        return self.rows.isEmpty()

    def lacks(self, header: str) -> bool:
        """Return whether the header is known to be missing, without reading any records."""
        return header not in self.names

    def has(self, header: str) -> Column:
        """Return a boolean column indicating whether the record's source file has the header."""
        return lit(not self.lacks(header))

    def column(self, header: str) -> Column:
        """Return the column for ``header``, with null where the field is empty or the header is missing."""
        column_sql = "NULL" if self.lacks(header) else f"`{self.names[header]}`"
        return expr(f"CAST({column_sql} AS string)")

    def column_or(self, header: str, fallback_header: str) -> Column:
        """Return the column for ``header``, using ``fallback_header`` for files that do not have it."""
        return when(self.has(header), self.column(header)).otherwise(
            self.column(fallback_header)
        )

    def extended(self, df: DataFrame, header: str, column_name: str) -> "Extract":
        """Return a copy of this extract backed by ``df``, with ``header`` mapped to the new column ``column_name``."""
        return type(self)(df, {**self.names, header: column_name})


class MixedExtract(Extract):
    """Records from multiple files. A column is null where the file lacks the header, and '' for an empty field."""

    def has(self, header: str) -> Column:
        return expr(f"`{self.names[header]}` IS NOT NULL")

    def column(self, header: str) -> Column:
        return expr(f"nullif(`{self.names[header]}`, '')")
