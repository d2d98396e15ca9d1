"""Refresh all five outputs from the two change feeds, without a new extract.

The feeds are applied to the sources, and the regular export runs on the result. A change of school, grade or homeroom
therefore propagates to Classes and Enrollments, and a single change can create, rename or empty a homeroom or blend.
"""

import datetime
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from rosterspark.changes.schedule import (
    ADD,
    CHANGE_ORDER,
    SEAT_KEY,
    filter_valid_changes,
)
from rosterspark.changes.students import UPDATE_ORDER
from rosterspark.functions.text import clean, is_present
from rosterspark.operators.columns import project
from rosterspark.operators.first_rows import keep_last
from rosterspark.operators.joins import lookup
from rosterspark.operators.overlaps import exclude_items
from rosterspark.plans.delivery import Delivery
from rosterspark.plans.export import ExportReport, export_delivery, open_delivery
from rosterspark.plans.inputs import SECTION_HEADER
from rosterspark.plans.roster import headers_read
from rosterspark.profiles import Profile
from rosterspark.scratch import Scratch
from rosterspark.session import run_concurrently
from rosterspark.sources.extracts import Extract
from rosterspark.sources.files import ReadOptions
from rosterspark.sources.tables import DEMOGRAPHICS, SCHEDULE, empty_as_null


def run_refresh(
    spark: SparkSession,
    profile: Profile | str,
    sources: str | Mapping[str, DataFrame],
    schedule_changes: DataFrame,
    demographic_updates: DataFrame,
    output: str,
    *,
    as_of: datetime.date | None = None,
    strict: bool = False,
    options: ReadOptions | None = None,
    single_files: str | None = None,
) -> ExportReport:
    """Apply the change feeds to the sources and export the result. See :func:`run_export` for the other arguments.

    The feeds must contain all changes since the extracts were taken. Row order and duplicates do not affect the result,
    and the sources are not modified, so a refresh is idempotent.
    """
    with Scratch(spark) as scratch:
        delivery = open_delivery(
            scratch, profile, sources, as_of=as_of, strict=strict, options=options
        )
        refreshed = refresh_delivery(
            delivery, schedule_changes, demographic_updates, scratch
        )
        return export_delivery(refreshed, scratch, output, single_files)


def refresh_delivery(
    delivery: Delivery, changes: DataFrame, edits: DataFrame, scratch: Scratch
) -> Delivery:
    """Return the delivery with schedule changes and demographic updates applied, preserving its school year."""
    feeds = {
        SCHEDULE: (_apply_schedule_changes, changes),
        DEMOGRAPHICS: (_apply_demographic_updates, edits),
    }
    roles = {
        file: role
        for file, role in delivery.profile.file_roles.items()
        if role in feeds
    }

    def refresh_extract(file: str) -> tuple[str, Extract]:
        merge_fn, feed = feeds[roles[file]]
        merged = merge_fn(
            delivery.extract(file), empty_as_null(feed), delivery.profile, scratch
        )
        return file, Extract(scratch.table(roles[file], merged.rows), merged.names)

    return delivery.with_extracts(
        dict(run_concurrently(delivery.spark, refresh_extract, roles))
    )


def _apply_schedule_changes(
    schedule: Extract, changes: DataFrame, profile: Profile, scratch: Scratch
) -> Extract:
    """Remove each changed seat's rows and append its latest change if it is an add, in ``change_id`` order."""
    value_columns = [name for name in changes.columns if name not in SEAT_KEY]
    latest_changes = scratch.table(
        "changes",
        keep_last(filter_valid_changes(changes), SEAT_KEY, value_columns, CHANGE_ORDER),
    )
    section_id = clean(schedule.column_or(SECTION_HEADER, profile.section_key))
    join_keys = {
        "_student": schedule.column(profile.student_key),
        "_section": section_id,
    }
    changed_keys = latest_changes.select(*SEAT_KEY).toDF(*join_keys)
    unchanged = exclude_items(
        schedule.rows.withColumns(join_keys),
        changed_keys,
        "_section",
        "_student",
        scratch,
    )
    added = latest_changes.filter(col("change_type") == ADD)
    added = added.withColumn(
        "row_no",
        col("change_id")
        + _compute_row_no_offset(schedule, latest_changes, "change_id"),
    )
    aliases = {
        profile.student_key: "student_id",
        profile.section_key: "master_timetable_id",
        profile.teacher_key: "teacher_id",
        "course code": "district_course_code",
    }
    return _union_extract_and_feed(schedule, unchanged, added, aliases, profile)


def _apply_demographic_updates(
    students: Extract, edits: DataFrame, profile: Profile, scratch: Scratch
) -> Extract:
    """Upsert each student's latest update, replacing all their rows and keeping their first ``row_no``.

    New students are appended in ``update_id`` order.
    """
    edits = edits.filter(is_present("student_number"))
    keyed_updates = edits.withColumn("_student", col("student_number"))
    latest_updates = scratch.table(
        "edits", keep_last(keyed_updates, ["_student"], edits.columns, UPDATE_ORDER)
    )
    keyed_students = students.rows.withColumn(
        "_student", students.column(profile.student_header("User ID"))
    )
    first_row_numbers = keyed_students.groupBy("_student").agg(
        F.min("row_no").alias("row_no")
    )
    row_no = coalesce(
        "row_no",
        col("update_id")
        + _compute_row_no_offset(students, latest_updates, "update_id"),
    )
    upserts = latest_updates.join(first_row_numbers, "_student", "left").withColumn(
        "row_no", row_no
    )
    aliases = {
        profile.student_header("User ID"): "student_number",
        profile.student_header("Grade"): "grade",
        profile.student_header("Homeroom"): "homeroom",
        profile.student_key: "student_number",
        profile.teacher_key: "teacher_id",
    }
    return _union_extract_and_feed(
        students,
        lookup(keyed_students, latest_updates.select("_student"), ["_student"], "anti"),
        upserts,
        aliases,
        profile,
    )


def _compute_row_no_offset(extract: Extract, feed: DataFrame, id_column: str) -> int:
    """Return the offset that maps a feed's IDs to ``row_no`` values above the extract's maximum."""
    max_row_no = extract.rows.agg(F.max("row_no")).first()[0]
    min_feed_id = feed.agg(F.min(id_column)).first()[0]
    return (max_row_no or 0) + 1 - (min_feed_id or 0)


def _union_extract_and_feed(
    extract: Extract,
    unchanged_rows: DataFrame,
    feed_rows: DataFrame,
    aliases: Mapping[str, str],
    profile: Profile,
) -> Extract:
    """Union ``unchanged_rows`` and ``feed_rows`` using the extract's headers, or the feed's if the extract is empty.

    ``aliases`` maps headers whose names can vary between extracts to the corresponding feed columns.
    """
    feed = Extract(feed_rows, {**aliases, **Extract.of(feed_rows).names})
    headers = sorted(
        headers_read(profile) & set((feed if extract.is_empty else extract).names)
    )
    column_names = {header: f"field_{index}" for index, header in enumerate(headers)}
    unchanged_rows, feed_rows = (
        project(
            df,
            ["row_no"],
            {name: source.column(header) for header, name in column_names.items()},
        )
        for source, df in ((extract, unchanged_rows), (feed, feed_rows))
    )
    return Extract(unchanged_rows.union(feed_rows), column_names)
