"""Isolate errors in user-defined transforms to the uploads whose values caused them."""

import logging
from collections.abc import Iterator
from contextlib import suppress

import pandas as pd
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    isnull,
    lit,
    pandas_udf,
    spark_partition_id,
    try_to_binary,
    when,
)
from pyspark.util import PythonEvalType

from rosterspark.operators.first_rows import keep_first, union_by_name
from rosterspark.operators.joins import lookup
from rosterspark.plans.trials import Field, TransformValidator, is_data_error, error_in
from rosterspark.profiles.model import Transform
from rosterspark.scratch import Scratch
from rosterspark.sources.extracts import Extract

log = logging.getLogger(__name__)

FAILURE_SCHEMA = "upload_id bigint, entity string, field_name string, record_no bigint, bad_value string"
# Getting an error message means rerunning the transform. Past this many values per field, warnings reuse the first one.
EXPLAINED_VALUES = 50

_VALUES_SCHEMA = pa.schema(
    {"upload_id": pa.int64(), "row_no": pa.int64(), "value": pa.string()}
)
_ROW_UDF_EVAL_TYPES = (
    PythonEvalType.SQL_BATCHED_UDF,
    PythonEvalType.SQL_ARROW_BATCHED_UDF,
)


class UploadTransformValidator(TransformValidator):
    """Validate transforms for the uploads of one profile. An error nulls the field only in the affected upload."""

    def __init__(self, scratch: Scratch) -> None:
        super().__init__()
        self._scratch = scratch
        self._failures: dict[Field, DataFrame] = {}

    def transformed(
        self, field: Field, extract: Extract, header: str, transform: Transform
    ) -> Column:
        text = extract.column(header)
        has_header = extract.has(header)
        values = extract.rows.select(
            "upload_id", "row_no", text.alias("value"), has_header.alias("has_header")
        )
        if not error_in(values, transform):
            return when(has_header, transform(text).cast("string"))

        values = values.where("has_header").drop("has_header")
        self._failures[field] = failures = find_first_failures(
            values, transform, self._scratch
        )
        _log_failures(field, failures, transform)
        valid_row = lookup(
            values, failures.select("upload_id"), ["upload_id"], "anti"
        ).first()
        if valid_row is None:
            return lit(None).cast("string")
        # Spark evaluates a Python UDF on every row regardless of the condition, so give nulled rows a valid input.
        is_valid = has_header & isnull(self._flag(field))
        return when(
            is_valid,
            transform(when(is_valid, text).otherwise(valid_row.value)).cast("string"),
        )

    def flagged(self, entity: str, df: DataFrame) -> DataFrame:
        for field, failures in self._failures.items():
            if field[0] == entity:
                df = lookup(
                    df,
                    failures.select("upload_id", lit(True).alias(self._flag(field))),
                    ["upload_id"],
                )
        return df

    def failures(self) -> Iterator[DataFrame]:
        """For each failed field, yield the first failing record per upload, in :data:`FAILURE_SCHEMA`."""
        for (entity, name), failures in self._failures.items():
            tagged = failures.withColumns(
                {"entity": lit(entity), "field_name": lit(name)}
            )
            yield tagged.selectExpr(
                "upload_id",
                "entity",
                "field_name",
                "row_no AS record_no",
                "value AS bad_value",
            )

    def _flag(self, field: Field) -> str:
        return f"failed_{list(self._failures).index(field)}"


def find_first_failures(
    values: DataFrame, transform: Transform, scratch: Scratch
) -> DataFrame:
    """Return the first ``upload_id, row_no, value`` row per upload on which ``transform`` raises an error.

    A single pass is enough if the error can be caught where it is raised: in native Spark expressions, or when the
    transform is itself a UDF. A UDF nested in an expression fails the whole job, so its input is bisected instead.
    """
    if error_in(values.limit(0), transform):
        return scratch.table(
            "failures", keep_first(values, ["upload_id"], ["row_no", "value"])
        )
    try:
        failing_rows = values.where(_raises_error(transform, col("value")))
        failures = scratch.table(
            "failures", keep_first(failing_rows, ["upload_id"], ["row_no", "value"])
        )
    except (PySparkException, Py4JJavaError) as error:
        if not is_data_error(error):
            raise
        failures = values.limit(0)
    remaining = lookup(values, failures.select("upload_id"), ["upload_id"], "anti")
    if not error_in(remaining, transform):
        return failures
    return union_by_name(
        [
            failures,
            _search_first_failures(
                scratch.table("values", remaining), transform, scratch
            ),
        ]
    )


def _raises_error(transform: Transform, value: Column) -> Column:
    """Return a boolean column that is true where ``transform`` raises an error on ``value``.

    Relies on ``try_to_binary`` returning null for any error raised while evaluating its argument.
    """
    eval_type = getattr(transform, "evalType", None)
    if eval_type in (*_ROW_UDF_EVAL_TYPES, PythonEvalType.SQL_SCALAR_PANDAS_UDF):
        return _make_error_check_udf(transform.func, eval_type in _ROW_UDF_EVAL_TYPES)(
            value
        )
    try_result = try_to_binary(
        concat_ws("", transform(value).cast("string")), lit("utf-8")
    )
    # The always-true branch stops Spark's subexpression elimination from hoisting expressions out of try_to_binary.
    return isnull(when(spark_partition_id() >= 0, try_result))


def _make_error_check_udf(func: Transform, is_row_udf: bool) -> Transform:
    """Build a pandas UDF that flags the values on which ``func`` raises an error.

    The helpers are nested so that Spark serializes them by value.
    """

    def find_failing(values: pd.Series) -> list:
        with suppress(Exception):
            _ = (
                list(map(func, values))
                if is_row_udf
                else func(values.reset_index(drop=True))
            )
            return []
        mid = len(values) // 2
        return (
            find_failing(values.iloc[:mid]) + find_failing(values.iloc[mid:])
            if mid
            else list(values)
        )

    def is_failing(values: pd.Series) -> pd.Series:
        return values.isin(find_failing(values.drop_duplicates()))

    return pandas_udf(is_failing, "boolean")


def _search_first_failures(
    values: DataFrame, transform: Transform, scratch: Scratch
) -> DataFrame:
    """Find each upload's first failing row by bisection. At least one row in ``values`` must fail.

    A bad value fails in every upload that contains it, so only earlier rows remain candidates. Each search therefore
    resolves both a value and an upload, and the number of searches is bounded by the smaller of the two counts.
    """
    bad_rows = []
    candidates = values
    failures = values.limit(0)
    while bad_row := next(_halved(candidates, transform), None):
        bad_rows.append(bad_row)
        bad_values = scratch.spark.createDataFrame(
            pa.Table.from_pylist(bad_rows, _VALUES_SCHEMA)
        ).select("value")
        failing_rows = lookup(values, bad_values, ["value"], "semi", nulls_match=True)
        failures = scratch.table(
            "failures", keep_first(failing_rows, ["upload_id"], ["row_no", "value"])
        )
        joined = lookup(
            values,
            failures.selectExpr("upload_id", "row_no AS failed_at"),
            ["upload_id"],
        )
        candidates = joined.where("failed_at IS NULL OR row_no < failed_at").drop(
            "failed_at"
        )
        if not error_in(candidates, transform):
            break
    return failures


def _halved(values: DataFrame, transform: Transform) -> Iterator[dict]:
    """Recursively bisect ``values`` and yield each upload's first failing row. At least one row must fail."""
    for column in ("upload_id", "row_no"):
        low, high = values.agg(F.min(column), F.max(column)).first()
        if low < high:
            in_lower_half = col(column) <= (low + high) // 2
            for half in (values.where(in_lower_half), values.where(~in_lower_half)):
                if error_in(half, transform):
                    yield from _halved(half, transform)
                    if column == "row_no":
                        break
            return
    yield values.first().asDict()


def _log_failures(field: Field, failures: DataFrame, transform: Transform) -> None:
    (entity, name), errors = field, {}
    for upload_id, record_no, value in failures.toLocalIterator():
        if value not in errors and len(errors) < EXPLAINED_VALUES:
            value_df = failures.sparkSession.createDataFrame(
                pa.Table.from_pylist([{"value": value}], _VALUES_SCHEMA)
            )
            errors[value] = error_in(value_df, transform)
        error = errors.get(value) or f"an error, such as {next(iter(errors.values()))}"
        log.warning(
            "%s is left empty in %s of upload %d: record %d raised %s",
            name,
            entity,
            upload_id,
            record_no,
            error,
        )
