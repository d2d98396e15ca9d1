"""Streaming jobs that parse and export uploads as they arrive."""

import threading
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when
from pyspark.sql.streaming import DataStreamWriter

from rosterspark.operators.first_rows import keep_last, union_by_name
from rosterspark.operators.joins import lookup
from rosterspark.profiles import Profile
from rosterspark.scratch import Scratch
from rosterspark.session import run_concurrently
from rosterspark.sources.csv_folders import write_csv_folders
from rosterspark.sources.csv_output import safe_folder_name
from rosterspark.sources.upsert_table import UpsertTable
from rosterspark.streaming.job import StreamingJob
from rosterspark.uploads import intake
from rosterspark.uploads.export import (
    FAILURES_TABLE,
    WRITTEN,
    UploadRosters,
    export_in_ranges,
)
from rosterspark.uploads.ranges import prune_files
from rosterspark.uploads.rules import UploadRules

LANDING = "landing"
QUARANTINE = "quarantine"
HEADERS = "headers"

_OUTPUT_KEYS = ("district_code", "entity")
_UPLOAD_ORDER = ("received_at", "upload_id")


class FileIntakeJob(StreamingJob):
    """Parses uploaded files into landing (valid records), quarantine (bad records, unreadable files) and header areas.

    The areas are partitions of one table, so each file is parsed once and committed to all of them atomically.
    """

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        is_valid, is_header = (
            col("outcome") == outcome for outcome in (intake.KEPT, intake.HEADER)
        )
        parsed = intake.parse_files(stream).select(
            "upload_id",
            "file_id",
            "record_no",
            "outcome",
            "field_count",
            when(is_valid, intake.padded_fields())
            .when(is_header, col("column_names"))
            .alias("fields"),
            when(~is_valid, col("raw_record")).alias("raw_record"),
            when(is_valid, LANDING)
            .when(is_header, HEADERS)
            .otherwise(QUARANTINE)
            .alias("area"),
        )
        return (
            parsed.writeStream.format("parquet")
            .partitionBy("area")
            .option("path", self.table_path)
        )

    def records(self) -> DataFrame:
        """Return all stored records. Filter on ``area`` to read only the landing or quarantine partition."""
        schema = (
            "upload_id bigint, file_id bigint, record_no bigint, outcome string, field_count int,"
            " fields array<string>, raw_record string, area string"
        )
        return self.spark.read.schema(schema).parquet(self.table_path)

    def read(self) -> DataFrame:
        """Return per-upload counts of files, unreadable files, valid records and bad records."""
        return (
            self.records()
            .groupBy("upload_id")
            .agg(
                expr("count_if(record_no = 0) AS file_count"),
                expr(f"count_if(outcome = '{intake.UNREADABLE}') AS unreadable_files"),
                expr(f"count_if(outcome = '{intake.KEPT}') AS kept_records"),
                expr(f"count_if(outcome = '{intake.TOO_MANY_FIELDS}') AS bad_records"),
            )
        )


class UploadExportsJob(StreamingJob):
    """Exports each district's latest valid upload to ``<folder>/rosters/district=<code>/entity=<Entity>/``.

    The input is a stream of uploads whose files must already be in the Parquet table at ``files_path``. A ledger
    tracks each output's source upload, so an upload that is rejected, older or empty for an entity does not
    overwrite that output. The ledger is written last, so a batch that fails midway can safely be retried.
    ``<folder>/reports`` records each upload's status, and ``<folder>/transform_failures`` lists the values to fix.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        files_path: str,
        profiles: Sequence[Profile] | None = None,
    ) -> None:
        super().__init__(spark, folder)
        self._files_path = files_path
        self._rules = UploadRules(profiles)
        schema = "district_code string, entity string, upload_id bigint, row_count bigint, received_at timestamp"
        self._ledger = UpsertTable(
            self.spark, self.table_path, schema, _OUTPUT_KEYS, _UPLOAD_ORDER
        )
        # A district's uploads may span several concurrent ranges, so ledger access must be serialized.
        self._publishing = threading.Lock()

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._export)

    def read(self) -> DataFrame:
        """Return the ledger entry for each output: ``district_code, entity, upload_id, row_count``."""
        return self._ledger.read().drop("received_at")

    def _export(self, batch_df: DataFrame, batch_id: int) -> None:
        files = prune_files(batch_df, self.spark.read.parquet(self._files_path))
        paths = (
            f"{self.folder}/{table}/batch={batch_id}"
            for table in ("reports", FAILURES_TABLE)
        )
        export_in_ranges(batch_df, files, self._rules, self._publish, *paths)

    def _publish(self, rosters: UploadRosters, report: DataFrame) -> None:
        with self._publishing, Scratch(self.spark) as scratch:
            updates = scratch.table(
                "newest", self._newer_than_held(report.filter(col("status") == WRITTEN))
            )
            run_concurrently(
                self.spark,
                lambda output: self._write(updates, *output),
                rosters.outputs,
            )
            self._ledger.upsert(updates)

    def _write(self, updates: DataFrame, entity: str, rows: DataFrame) -> None:
        entity_updates = updates.filter(col("entity") == entity)
        districts = entity_updates.select(
            "upload_id", safe_folder_name("district_code").alias("district")
        )
        rows = lookup(rows, districts, ["upload_id"], "inner").drop("upload_id")
        write_csv_folders(
            rows, f"{self.folder}/rosters", district=col("district"), entity=lit(entity)
        )

    def _newer_than_held(self, incoming: DataFrame) -> DataFrame:
        candidates = union_by_name(
            [incoming.withColumn("is_offered", lit(True)), self._ledger.read()]
        )
        latest = keep_last(
            candidates,
            _OUTPUT_KEYS,
            [*_UPLOAD_ORDER, "row_count", "is_offered"],
            _UPLOAD_ORDER,
        )
        return latest.filter("is_offered")
