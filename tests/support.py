"""Test helpers for building small DataFrames and comparing results."""

import contextlib
import csv
import io
import textwrap
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples, using Arrow so that reading it needs no Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def extract(spark, csv_text):
    """Parse indented CSV text into an extract DataFrame, assigning ``row_no`` in line order."""
    header, *records = csv.reader(io.StringIO(textwrap.dedent(csv_text).strip("\n")))
    schema = ", ".join(["row_no bigint", *(f"`{name}` string" for name in header)])
    return make_df(
        spark,
        schema,
        [(row_no, *record) for row_no, record in enumerate(records, start=1)],
    )


def evaluate(spark, column_fn, cases):
    """Apply ``column_fn`` to each case (a string or tuple of strings) and return the results."""
    cases = [case if isinstance(case, tuple) else (case,) for case in cases]
    column_names = [f"argument_{i}" for i in range(len(cases[0]))]
    df = make_df(spark, ", ".join(f"{name} string" for name in column_names), cases)
    return [
        row[0]
        for row in df.select(column_fn(*(df[name] for name in column_names))).collect()
    ]


def rows(result):
    """Return the rows of a DataFrame or Arrow table as hashable tuples, rounding floats to nine decimal places."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(
        zip(
            *(
                [_normalize_value(value) for value in column.to_pylist()]
                for column in table.columns
            ),
            strict=True,
        )
    )


def assert_same_rows(actual, expected):
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_counts, expected_counts = (
        Counter(data if isinstance(data, list) else rows(data))
        for data in (actual, expected)
    )
    unexpected = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected[:5]}, missing: {missing[:5]}"


def run_sql(data_dir, query):
    """Run a DuckDB query against a directory of Parquet tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(query).to_arrow_table()


def get_physical_plan(df):
    """Return the physical plan as a string. This is the final plan if the DataFrame has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextlib.contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _normalize_value(value):
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return float(f"{value:.9f}") if isinstance(value, float) else value
