"""A keyed, merge-on-read Parquet table whose upserts write only the changed rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from rosterspark.operators.first_rows import keep_last
from rosterspark.sources import folders

_SNAPSHOT = "snapshot"
_CHANGES = "changes"


class UpsertTable:
    """A table that exposes the latest row per key, ordered by the ``version`` columns.

    Updates are spread across all keys, so copy-on-write would rewrite the whole table each time. Instead,
    each upsert adds a numbered partition and reads select the highest version per key. Every ``compact_every``
    upserts the table is compacted into a snapshot, after which earlier partitions are no longer read and may
    be expired. A partition becomes visible only when complete, and rows carry their version, so failed, late
    or replayed upserts are safe. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        version: Sequence[str],
        compact_every: int = 20,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = keys
        self.version = version
        self.compact_every = compact_every

    def read(self) -> DataFrame:
        """Return the latest row per key, as of this call."""
        return self._current(self._stored(self._live_folders()))

    def upsert(self, df: DataFrame) -> None:
        """Insert new keys and update existing keys for which ``df`` has a higher version."""
        active_partitions = self._live_folders()
        df = df.select(*self.schema.names)
        commit_type = _CHANGES
        if len(active_partitions) >= self.compact_every:
            df = self._current(df.union(self._stored(active_partitions)))
            commit_type = _SNAPSHOT
        commit_id = (
            int(active_partitions[-1].removeprefix("upsert=").partition("-")[0]) + 1
            if active_partitions
            else 1
        )
        (
            df.withColumn("upsert", lit(f"{commit_id:010}-{commit_type}"))
            .write.option("partitionOverwriteMode", "dynamic")
            .parquet(self.path, mode="overwrite", partitionBy="upsert")
        )

    def _live_folders(self) -> list[str]:
        """List the partition folders of the latest snapshot and all subsequent changes."""
        names = [
            name
            for name in folders.list_entry_names(self.spark, self.path)
            if name.startswith("upsert=")
        ]
        return names[
            max(
                (i for i, name in enumerate(names) if name.endswith(_SNAPSHOT)),
                default=0,
            ) :
        ]

    def _stored(self, partition_names: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{name}" for name in partition_names)
        )

    def _current(self, df: DataFrame) -> DataFrame:
        value_columns = [name for name in self.schema.names if name not in self.keys]
        return keep_last(df, self.keys, value_columns, self.version).select(
            *self.schema.names
        )
