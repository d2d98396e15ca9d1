"""Store the schedules of all uploads in one table with a common schema, regardless of source layout."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, lower

from rosterspark.functions.text import clean
from rosterspark.operators.columns import Columns, project, switch
from rosterspark.operators.joins import lookup
from rosterspark.plans.inputs import CLASS_HEADERS, SECTION_HEADER
from rosterspark.plans.school_year import YEAR_HEADER
from rosterspark.profiles import Profile, built_in_profiles
from rosterspark.sources import folders
from rosterspark.sources.extracts import Extract
from rosterspark.sources.tables import SCHEDULE
from rosterspark.uploads import intake

_TEXT_COLUMNS = (
    "school_year",
    "school_number",
    "student_id",
    "grade",
    "master_timetable_id",
    "course_code",
    "section_letter",
    "teacher_id",
)
_COLUMNS = ("upload_id", "record_no", *_TEXT_COLUMNS)

# Uploads are small, so consecutive IDs share a partition. New uploads then affect only the last few partitions.
UPLOADS_PER_PARTITION = 1024


class ScheduleTable:
    """A Parquet table of schedule records with standard column names, partitioned by upload ID range."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def load(
        self,
        uploads: DataFrame,
        files: DataFrame,
        profiles: Sequence[Profile] | None = None,
    ) -> None:
        """Load the latest schedule file for each upload, replacing any existing rows for that upload."""
        partition = expr(f"upload_id div {UPLOADS_PER_PARTITION}")
        new_rows = conform_schedules(
            uploads, files, profiles or built_in_profiles()
        ).withColumn("uploads", partition)
        if folders.has_partitions(self.spark, self.path):
            self._replace(
                uploads.select("upload_id").withColumn("uploads", partition), new_rows
            )
        else:
            self._write(new_rows)

    def read(self) -> DataFrame:
        """Read ``upload_id``, ``record_no`` and the standard columns."""
        return self._stored().select(*_COLUMNS)

    def _replace(self, upload_keys: DataFrame, new_rows: DataFrame) -> None:
        """Overwrite the partitions in ``upload_keys``, preserving the rows that belong to other uploads."""
        affected_partitions = {
            row.uploads for row in upload_keys.select("uploads").distinct().collect()
        }
        existing = self._stored().filter(col("uploads").isin(affected_partitions))
        unchanged = lookup(
            existing, upload_keys.select("upload_id"), ["upload_id"], "anti"
        )
        observation = Observation()
        self._write(
            new_rows.unionByName(unchanged).observe(
                observation, collect_set("uploads").alias("partitions")
            )
        )
        # Dynamic partition overwrite skips partitions with no output rows, so clear those explicitly.
        for stale_partition in affected_partitions.difference(
            observation.get["partitions"]
        ):
            new_rows.select(*_COLUMNS).limit(0).write.parquet(
                f"{self.path}/uploads={stale_partition}", "overwrite"
            )

    def _write(self, df: DataFrame) -> None:
        df.write.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, "overwrite", "uploads"
        )

    def _stored(self) -> DataFrame:
        text_ddl = ", ".join(f"{name} string" for name in _TEXT_COLUMNS)
        return self.spark.read.schema(
            f"upload_id bigint, record_no bigint, {text_ddl}, uploads bigint"
        ).parquet(self.path)


def conform_schedules(
    uploads: DataFrame, files: DataFrame, profiles: Sequence[Profile]
) -> DataFrame:
    """Conform each upload's latest schedule to the standard schema. Only files with a schedule file name are parsed."""
    file_names = {
        profile.name: {"file_name": lit(profile.class_sources.get(SCHEDULE))}
        for profile in profiles
    }
    expected = uploads.select("upload_id", lower("profile_name").alias("profile"))
    expected = expected.filter(col("profile").isin(*file_names)).withColumns(
        switch("profile", file_names)
    )
    latest_files = files.groupBy("upload_id", "file_name").agg(
        F.max("file_id").alias("file_id")
    )
    schedule_files = latest_files.join(expected, ["upload_id", "file_name"]).select(
        "file_id", "profile"
    )

    headers = {*CLASS_HEADERS, YEAR_HEADER}.union(
        *(profile.named_headers for profile in profiles)
    )
    schedule = intake.extract_files(
        files, [profile.class_sources.get(SCHEDULE) for profile in profiles], headers
    )
    columns = switch(
        "profile",
        {profile.name: _standard_columns(schedule, profile) for profile in profiles},
    )
    records = lookup(
        schedule.rows.filter(col("outcome") == intake.KEPT),
        schedule_files,
        ["file_id"],
        "inner",
    )
    return project(records, ["upload_id", "row_no"], columns).withColumnRenamed(
        "row_no", "record_no"
    )


def _standard_columns(schedule: Extract, profile: Profile) -> Columns:
    return {
        **{
            name: schedule.column(name.replace("_", " "))
            for name in _TEXT_COLUMNS
            if name != "student_id"
        },
        "student_id": schedule.column(profile.student_key),
        "master_timetable_id": clean(schedule.column(SECTION_HEADER)),
        "course_code": schedule.column_or("district course code", "course code"),
        "teacher_id": clean(schedule.column(profile.teacher_key)),
    }
