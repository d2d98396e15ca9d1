"""Helpers for building projections from named column expressions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

Columns = dict[str, Column]


def project(
    df: DataFrame, passthrough_cols: Sequence[str], columns: Columns
) -> DataFrame:
    """Select ``passthrough_cols`` followed by the named expressions in ``columns``."""
    return df.select(*passthrough_cols, *columns.values()).toDF(
        *passthrough_cols, *columns
    )


def switch(selector_col: str, cases: Mapping[str, Columns]) -> Columns:
    """Build a CASE WHEN expression per column that branches on the value of ``selector_col``.

    All cases must define the same column names, and the last case is the default. Spark optimises away
    the condition where the branches are identical, so only columns that differ add any cost.
    """
    *branches, (_, result) = cases.items()
    for case, columns in branches:
        condition = col(selector_col) == case
        result = {
            name: when(condition, column).otherwise(result[name])
            for name, column in columns.items()
        }
    return result
