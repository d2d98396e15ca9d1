"""Intermediate tables materialized on shared storage.

A result that several steps read is written once under ``spark.checkpoint.dir``. Unlike a cache, it survives
executor loss, truncates the lineage, and gives Spark accurate size statistics for choosing a join strategy.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from rosterspark.sources.folders import locate

CHECKPOINT_DIR = "spark.checkpoint.dir"


class Scratch:
    """A temporary folder for one job's intermediate data, created on first use.

    It is deleted when the application exits, or earlier if closed, e.g. by a ``with`` block. If ``parent`` is given,
    it is created there as a hidden subfolder, for staging files that will be renamed into ``parent``.
    """

    def __init__(self, spark: SparkSession, parent: str | None = None) -> None:
        self.spark = spark
        self._parent = parent
        self._name = f"{'.' if parent else ''}rosterspark-{uuid.uuid4().hex}"
        self._root: str | None = None

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_: object) -> None:
        self.close()

    def close(self) -> None:
        """Delete the scratch folder if it was created."""
        if self._root:
            file_system, root = locate(self.spark, self._root)
            file_system.cancelDeleteOnExit(root)
            file_system.delete(root, True)
            self._root = None

    def path(self, name: str) -> str:
        """Return a new unique path in the scratch folder."""
        if not self._root:
            self._root = f"{(self._parent or _resolve_shared_folder(self.spark)).rstrip('/')}/{self._name}"
            file_system, root = locate(self.spark, self._root)
            file_system.mkdirs(root)
            file_system.deleteOnExit(root)
        return f"{self._root}/{name}-{uuid.uuid4().hex[:8]}"

    def table(self, name: str, df: DataFrame, *partition_by: str) -> DataFrame:
        """Eagerly materialize ``df`` as Parquet and return a DataFrame that reads it back."""
        path = self.path(name)
        df.write.parquet(path, partitionBy=list(partition_by) or None)
        return self.spark.read.schema(df.schema).parquet(path)

    def counted_table(
        self, name: str, df: DataFrame, condition: str = "true"
    ) -> tuple[DataFrame, int]:
        """Materialize ``df`` with :meth:`table` and also count the rows matching ``condition``, without an extra job."""
        observation = Observation()
        table = self.table(
            name, df.observe(observation, expr(f"count_if({condition}) AS found"))
        )
        return table, observation.get["found"]


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, otherwise a temporary path that is deleted when the application exits."""
    return output or Scratch(spark).path("output")


def _resolve_shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that all executors can reach"
        )
    return f"file:{tempfile.gettempdir()}"
