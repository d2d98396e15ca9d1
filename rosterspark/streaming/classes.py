"""Streaming jobs that derive enrollments and blended classes from schedule and timetable rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, collect_set, expr, lit, size
from pyspark.sql.streaming import DataStreamWriter

from rosterspark.functions.classes import UNKNOWN_COURSE, format_grade_range
from rosterspark.functions.people import STUDENT
from rosterspark.operators.joins import salted_lookup
from rosterspark.plans.blends import (
    MIN_BLEND_GRADES,
    blend_columns,
    get_course_titles,
    get_section_grades,
    with_class_ids,
)
from rosterspark.plans.classes import filter_subject_rows
from rosterspark.plans.delivery import Delivery
from rosterspark.plans.inputs import ClassInputs
from rosterspark.plans.roster import Roster
from rosterspark.sources.tables import CLASS_INFO, SCHEDULE
from rosterspark.sources.upsert_table import UpsertTable
from rosterspark.streaming.job import StreamingJob


class SubjectEnrollmentsJob(StreamingJob):
    """Appends enrollments from a stream of schedule rows, deduplicated by class and student.

    Sections are mapped to blends using a snapshot of ``static_roster`` taken when the job starts.
    """

    has_large_state = True

    def __init__(self, static_roster: Roster, folder: str) -> None:
        super().__init__(static_roster.delivery.spark, folder)
        self._known = static_roster

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        roster = self._known
        sections = roster.scratch.table("blend-sections", roster.blends.sections())
        rows = filter_subject_rows(_build_stream_inputs(roster, SCHEDULE, stream))
        joined = with_class_ids(
            salted_lookup(rows, sections, "section_id", roster.inputs.schedule),
            roster.inputs.year,
        )
        candidates = joined.selectExpr(
            "class_id",
            "student_id AS user_id",
            f"'{STUDENT}' AS user_role",
            "school_id",
        )
        enrollments = candidates.dropDuplicates(["class_id", "user_id"])
        return enrollments.writeStream.format("parquet").option("path", self.table_path)

    def read(self) -> DataFrame:
        schema = "class_id string, user_id string, user_role string, school_id string"
        return self.spark.read.schema(schema).parquet(self.table_path)


class BlendDetectionJob(StreamingJob):
    """Maintains the blends table from a stream of class meetings, which may arrive out of order.

    Section grades, course titles and the year come from a snapshot of ``static_roster`` taken when the job starts.
    Each micro-batch upserts only the sessions it affects.
    """

    def __init__(self, static_roster: Roster, folder: str) -> None:
        super().__init__(static_roster.delivery.spark, folder)
        self._known = static_roster
        schema = (
            "class_id string, class_name string, grades string, school_id string, section_ids array<string>,"
            " meetings bigint"
        )
        # A session's meeting count only increases, so it serves as the version column.
        self._table = UpsertTable(
            self.spark, self.table_path, schema, ["class_id"], ["meetings"]
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        inputs = self._known.inputs
        scratch = self._known.scratch
        grades = inputs.where_any(
            get_section_grades(inputs).select("section_id", "grade"), inputs.courses
        )
        meetings = _build_stream_inputs(self._known, CLASS_INFO, stream).meetings
        for join_key, lookup_df in {
            "section_id": grades,
            "course_code": get_course_titles(inputs),
        }.items():
            meetings = salted_lookup(
                meetings, scratch.table("known", lookup_df), join_key, inputs.meetings
            )
        sessions = meetings.groupBy("session_key").agg(
            expr("count(*) AS meetings"),
            expr("collect_set(grade) AS codes"),
            collect_set(coalesce("title", lit(UNKNOWN_COURSE))).alias("titles"),
            expr("sort_array(collect_set(section_id)) AS section_ids"),
            expr("min_by(school_id, row_no) AS school_id"),
            expr("min_by(teacher_name, row_no) AS teacher_name"),
        )
        blends = sessions.filter(size("codes") >= MIN_BLEND_GRADES).withColumn(
            "grades", format_grade_range("codes")
        )
        update_writer = blends.withColumns(
            blend_columns(inputs.year)
        ).writeStream.outputMode("update")
        return update_writer.foreachBatch(
            lambda batch_df, _: self._table.upsert(batch_df)
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("meetings")


def _build_stream_inputs(roster: Roster, role: str, stream: DataFrame) -> ClassInputs:
    return ClassInputs(
        Delivery.from_frames(
            roster.delivery.spark, {role: stream}, roster.delivery.profile
        )
    )
