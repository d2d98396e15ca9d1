"""Streaming jobs for the two change feeds, which contain late, out-of-order and duplicate rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, floor
from pyspark.sql.streaming import DataStreamWriter

from rosterspark.changes.schedule import ADD, DROP, filter_valid_seats
from rosterspark.changes.students import StudentsTable
from rosterspark.functions.dates import (
    MICROS_PER_SECOND,
    SECONDS_PER_HOUR,
    micros_between,
    to_time_bucket,
    utc_date,
)
from rosterspark.profiles import Profile
from rosterspark.sources.tables import empty_as_null
from rosterspark.sources.upsert_table import UpsertTable
from rosterspark.streaming.job import StreamingJob

LATE_THRESHOLD_SECONDS = SECONDS_PER_HOUR
SWITCH_WINDOW_SECONDS = 30 * 60


class StudentsUpsertJob(StreamingJob):
    """Upserts demographic updates into ``table``, which is initially loaded from the extract."""

    def __init__(
        self, spark: SparkSession, folder: str, profile: Profile | None = None
    ) -> None:
        super().__init__(spark, folder)
        self.table = StudentsTable(spark, self.table_path, profile)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(
            lambda batch_df, _: self.table.apply(batch_df)
        )

    def read(self) -> DataFrame:
        return self.table.read()


class DailyChangesJob(StreamingJob):
    """Counts adds, drops and late changes per school and UTC day. Late changes count toward their event date."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = (
            "school_number string, change_date date, add_count bigint, drop_count bigint, other_count bigint,"
            " late_count bigint, changes bigint"
        )
        # A day's change count increases monotonically, so it serves as the row version.
        self._table = UpsertTable(
            spark,
            self.table_path,
            schema,
            ["school_number", "change_date"],
            ["changes"],
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        changes_df = empty_as_null(stream).select(
            "change_id",
            "school_number",
            "change_type",
            utc_date("changed_at").alias("change_date"),
            (
                micros_between("changed_at", "sent_at")
                > LATE_THRESHOLD_SECONDS * MICROS_PER_SECOND
            ).alias("is_late"),
        )
        daily_counts_df = (
            changes_df.dropDuplicates(["change_id"])
            .groupBy("school_number", "change_date")
            .agg(
                expr("count(*) AS changes"),
                expr(f"count_if(change_type = '{ADD}') AS add_count"),
                expr(f"count_if(change_type = '{DROP}') AS drop_count"),
                expr("count_if(is_late) AS late_count"),
            )
            .withColumn("other_count", expr("changes - add_count - drop_count"))
        )
        return daily_counts_df.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, _: self._table.upsert(batch_df)
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("changes")


class SectionSwitchesJob(StreamingJob):
    """Appends each :func:`section_switches` row exactly once, as soon as both its drop and its add have arrived."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            section_switches(stream)
            .writeStream.format("parquet")
            .option("path", self.table_path)
        )

    def read(self) -> DataFrame:
        schema = (
            "drop_id bigint, add_id bigint, student_id string, from_section string, to_section string,"
            " gap_seconds bigint"
        )
        return self.spark.read.schema(schema).parquet(self.table_path)


def section_switches(
    changes_df: DataFrame, window_seconds: int = SWITCH_WINDOW_SECONDS
) -> DataFrame:
    """Join each drop to the same student's adds of other sections within the following ``window_seconds``.

    Supports batch and streaming input. The join key includes a time bucket, so a drop is compared only with adds in
    the same or next bucket. This also limits skew by spreading a student with many changes across tasks.
    """

    def select_changes(
        change_type: str, id_alias: str, section_alias: str, time_alias: str
    ) -> DataFrame:
        valid_df = filter_valid_seats(
            changes_df.filter(col("change_type") == change_type)
        )
        deduped_df = valid_df.select(
            "change_id", "student_id", "section_id", "changed_at"
        ).dropDuplicates(["change_id"])
        return deduped_df.toDF(
            id_alias, "student_id", section_alias, time_alias
        ).withColumn("period", to_time_bucket(time_alias, window_seconds))

    drops_df = select_changes(DROP, "drop_id", "from_section", "dropped_at")
    adds_df = select_changes(ADD, "add_id", "to_section", "added_at")
    gap_micros = micros_between("dropped_at", "added_at")
    return (
        drops_df.withColumn("period", expr("explode(array(period, period + 1))"))
        .join(adds_df, ["student_id", "period"])
        .filter(
            gap_micros.between(0, window_seconds * MICROS_PER_SECOND)
            & expr("from_section != to_section")
        )
        .withColumn("gap_seconds", floor(gap_micros / MICROS_PER_SECOND))
        .select(
            "drop_id",
            "add_id",
            "student_id",
            "from_section",
            "to_section",
            "gap_seconds",
        )
    )
