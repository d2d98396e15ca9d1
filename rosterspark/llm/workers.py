"""Cache objects that are expensive to initialize on each Python worker, for reuse across a job's tasks."""

from collections.abc import Callable
from typing import Generic, TypeVar

from pyspark.sql import SparkSession

Built = TypeVar("Built")


class PerWorker(Generic[Built]):
    """Lazily call ``factory(*arguments)`` once per worker. The arguments must be plain, fixed-size data.

    The arguments are broadcast and the instance is cached in the worker's copy, so Spark releases both together.
    """

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Built], *arguments: object
    ) -> None:
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Built:
        """Return this worker's instance, creating it on first use."""
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["arguments"])
        return cache["built"]
