"""Dry-run user-defined transforms before writing output, since they may raise any error on any value."""

import logging
from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException, PythonException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from rosterspark.profiles.model import Transform
from rosterspark.sources.extracts import Extract

log = logging.getLogger(__name__)

# An (entity, field name) pair.
Field = tuple[str, str]

# Spark error conditions and JVM exceptions that indicate a storage or cluster failure rather than bad data.
_INFRASTRUCTURE_ERROR_CONDITIONS = (
    "[FAILED_READ_FILE",
    "[SPARK_JOB_CANCELLED",
    "[TASK_WRITE_FAILED",
    "[UNABLE_TO_ACQUIRE_MEMORY",
)
_INFRASTRUCTURE_EXCEPTIONS = (
    "java.io.EOFException",
    "java.io.FileNotFoundException",
    "java.io.IOException",
    "java.lang.InterruptedException",
    "java.lang.OutOfMemoryError",
    "java.net.ConnectException",
    "java.net.SocketException",
    "java.net.SocketTimeoutException",
    "org.apache.spark.shuffle.FetchFailedException",
)
_SPARK_EXCEPTION = "org.apache.spark.SparkException"


class TransformValidator:
    """Validates transforms for a single delivery. Any transform error nulls the field in every record.

    ``errors`` maps each validated field to its error message, or to None if the transform succeeded.
    """

    def __init__(self) -> None:
        self.errors: dict[Field, str | None] = {}

    def transformed(
        self, field: Field, extract: Extract, header: str, transform: Transform
    ) -> Column:
        """Apply ``transform`` to the ``header`` column, or return a null column if it fails validation."""
        if field not in self.errors:
            self.errors[field] = error_in(
                extract.rows.select(extract.column(header).alias("value")), transform
            )
            if self.errors[field]:
                log.warning(
                    "%s is left empty in %s: its transform failed: %s",
                    field[1],
                    field[0],
                    self.errors[field],
                )
        return (
            lit(None) if self.errors[field] else transform(extract.column(header))
        ).cast("string")

    def flagged(self, entity: str, df: DataFrame) -> DataFrame:
        """Add any helper columns that :meth:`transformed` needs to the source rows. This implementation needs none."""
        return df


def error_in(values_df: DataFrame, transform: Transform) -> str | None:
    """Dry-run ``transform`` on the ``value`` column and return its error, if any. Unrelated failures are re-raised.

    The values of a streaming DataFrame cannot be validated in advance.
    """
    try:
        transformed_df = values_df.select(transform(col("value")).cast("string"))
    except Exception as error:
        # User-defined code can raise any exception.
        return _summarize_error(error)
    try:
        if values_df.isLocal():
            transformed_df.collect()
        elif not transformed_df.isStreaming:
            transformed_df.write.format("noop").mode("overwrite").save()
    except (PySparkException, Py4JJavaError) as error:
        if not is_data_error(error):
            raise
        return _summarize_error(error)
    return None


def is_data_error(error: PySparkException | Py4JJavaError) -> bool:
    """Return whether a job failed in expression evaluation, rather than from I/O, executor failure or cancellation.

    Spark reports a lost executor or a shutdown as a bare SparkException, with no error condition and no other cause.
    """
    if isinstance(error, PythonException):
        return True
    causes = [cause.toString().partition(": ")[::2] for cause in _iter_causes(error)]
    if any(
        exc_type in _INFRASTRUCTURE_EXCEPTIONS
        or message.startswith(_INFRASTRUCTURE_ERROR_CONDITIONS)
        for exc_type, message in causes
    ):
        return False
    return not causes or any(
        exc_type != _SPARK_EXCEPTION or message.startswith("[")
        for exc_type, message in causes
    )


def _iter_causes(error: Exception) -> Iterator[JavaObject]:
    cause = (
        error.java_exception
        if isinstance(error, Py4JJavaError)
        else getattr(error, "_origin", None)
    )
    while cause is not None:
        yield cause
        cause = cause.getCause()


def _summarize_error(error: Exception) -> str:
    """Return a one-line summary of the first cause with a Spark error condition, or else of the root cause."""
    if isinstance(error, PythonException):
        return str(error).strip().splitlines()[-1]
    causes = [cause.toString() for cause in _iter_causes(error)] or [repr(error)]
    return next(
        (cause for cause in causes if cause.partition(": ")[2].startswith("[")),
        causes[-1],
    ).splitlines()[0]
