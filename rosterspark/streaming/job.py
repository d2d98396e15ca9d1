"""Base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rosterspark.session import SETTINGS

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


class StreamingJob(ABC):
    """A streaming job that stores its checkpoint and outputs in one folder on shared storage.

    When restarted on the same folder, it resumes from the checkpoint with exactly-once semantics.
    Jobs that set ``has_large_state`` use RocksDB even if the session is configured with the on-heap state store.
    """

    has_large_state = False

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.table_path = f"{folder}/table"

    def start(
        self,
        stream: DataFrame,
        state_partitions: int | None = None,
        **trigger: str | bool,
    ) -> StreamingQuery:
        """Start the query on a streaming DataFrame with the given ``trigger`` options, e.g. ``availableNow=True``.

        Every micro-batch commits every state partition, and the partition count is fixed on the first start. It
        defaults to the session's shuffle partitions, which suit large batch jobs better than small micro-batches.
        """
        writer = self.writer(stream).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        conf = stream.sparkSession.conf
        original_conf = {
            name: conf.get(name) for name in (_SHUFFLE_PARTITIONS, _STATE_STORE)
        }
        # The query copies the session config on start, so these overrides can be reverted afterwards.
        conf.set(
            _SHUFFLE_PARTITIONS, state_partitions or original_conf[_SHUFFLE_PARTITIONS]
        )
        if self.has_large_state and original_conf[_STATE_STORE].endswith(
            ".HDFSBackedStateStoreProvider"
        ):
            conf.set(_STATE_STORE, SETTINGS[_STATE_STORE])
        try:
            return (writer.trigger(**trigger) if trigger else writer).start()
        finally:
            for name, value in original_conf.items():
                conf.set(name, value)

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output written so far."""
