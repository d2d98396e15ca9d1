"""Apply adds and drops to the schedule.

A *seat* is a (student, section) pair. A change is valid if it has a seat key and its type is exactly ``ADD`` or
``DROP``. Each seat's changes are applied in event-time order, regardless of arrival order.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lag, lit, when

from rosterspark.functions.dates import utc_date
from rosterspark.functions.text import clean, is_present
from rosterspark.operators.first_rows import (
    keep_last,
    union_by_name,
    union_with_priority,
)
from rosterspark.operators.joins import lookup
from rosterspark.operators.sizing import estimate_task_count

ADD = "ADD"
DROP = "DROP"

ORIGIN_EXTRACT = "extract"
ORIGIN_CHANGE = "change"

SEAT_KEY = ("student_id", "section_id")
CHANGE_ORDER = ("changed_at", "change_id")
SCHEDULE_COLUMNS = (
    "school_number",
    "student_id",
    "grade",
    "master_timetable_id",
    "district_course_code",
    "section_letter",
    "teacher_id",
)


def filter_valid_seats(df: DataFrame) -> DataFrame:
    """Add ``section_id`` and keep the schedule rows or changes that have a complete seat key."""
    with_section = df.withColumn("section_id", clean("master_timetable_id"))
    return with_section.filter(isnotnull("section_id") & is_present("student_id"))


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Add ``section_id`` and keep the adds and drops that have a complete seat key."""
    return filter_valid_seats(changes.filter(col("change_type").isin(ADD, DROP)))


def to_stored_schedule(extract: DataFrame) -> DataFrame:
    """Convert a schedule extract to the merge target's schema.

    The schema is ``origin, origin_id``, the schedule columns, and ``change_type, changed_at`` (null if unchanged).
    """
    null_change_columns = (
        "string(NULL) AS change_type",
        "timestamp(NULL) AS changed_at",
    )
    return extract.selectExpr(
        f"'{ORIGIN_EXTRACT}' AS origin",
        "row_no AS origin_id",
        *SCHEDULE_COLUMNS,
        *null_change_columns,
    )


def merge_changes(stored_schedule: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge changes into the stored schedule, keeping only the latest change for each changed seat.

    Drops are kept as tombstones so that an older, late-arriving add cannot restore the seat. A feed can therefore be
    merged in arbitrary batches, in any order and more than once. Use :func:`get_active_seats` for the current schedule.
    """
    valid_changes = filter_valid_changes(changes)
    keyed_schedule = stored_schedule.withColumn(
        "section_id", clean("master_timetable_id")
    )
    unchanged = lookup(
        keyed_schedule.filter(col("origin") == ORIGIN_EXTRACT),
        valid_changes.select(*SEAT_KEY).distinct(),
        SEAT_KEY,
        "anti",
    )
    stored_changes = keyed_schedule.filter(
        col("origin") == ORIGIN_CHANGE
    ).withColumnRenamed("origin_id", "change_id")
    value_columns = [
        "change_type",
        *CHANGE_ORDER,
        *(name for name in SCHEDULE_COLUMNS if name not in SEAT_KEY),
    ]
    latest_changes = keep_last(
        union_by_name([stored_changes, valid_changes]),
        SEAT_KEY,
        value_columns,
        CHANGE_ORDER,
    )
    changed = latest_changes.withColumns(
        {"origin": lit(ORIGIN_CHANGE), "origin_id": col("change_id")}
    )
    return unchanged.select(stored_schedule.columns).union(
        changed.select(stored_schedule.columns)
    )


def get_active_seats(stored_schedule: DataFrame) -> DataFrame:
    """Return ``origin, origin_id`` and the schedule columns, excluding dropped seats."""
    return stored_schedule.filter(~col("change_type").eqNullSafe(DROP)).drop(
        "change_type", "changed_at"
    )


def to_schedule_extract(stored_schedule: DataFrame) -> DataFrame:
    """Convert a stored schedule to an extract whose ``row_no`` orders extract rows before change rows."""
    offset = stored_schedule.selectExpr(
        f"max(origin_id) FILTER (WHERE origin = '{ORIGIN_EXTRACT}')"
        f" - min(origin_id) FILTER (WHERE origin = '{ORIGIN_CHANGE}') + 1"
    ).first()[0]
    row_no = col("origin_id") + when(
        col("origin") == ORIGIN_CHANGE, offset or 0
    ).otherwise(0)
    return get_active_seats(stored_schedule).select(
        row_no.alias("row_no"), *SCHEDULE_COLUMNS
    )


def compute_daily_headcounts(extract: DataFrame, changes: DataFrame) -> DataFrame:
    """Return ``section_id, change_date, headcount, net_change`` for each UTC day on which a section has changes.

    Changes are first deduplicated to the latest per seat and day. Each change or extract row then contributes its
    difference from the seat's previous state, so a repeated state does not affect the headcount.
    """
    dated_changes = filter_valid_changes(changes).withColumns(
        {
            "change_date": utc_date("changed_at"),
            "held": (col("change_type") == ADD).cast("int"),
        }
    )
    end_of_day_states = keep_last(
        dated_changes, [*SEAT_KEY, "change_date"], ["held"], CHANGE_ORDER
    )
    # Initial seats are treated as adds with a null date, which sorts before all other dates.
    states = union_with_priority(
        [
            filter_valid_seats(extract).selectExpr(*SEAT_KEY, "1 AS held"),
            end_of_day_states,
        ]
    )
    states = states.repartition(
        estimate_task_count(extract.sparkSession, extract.count() + changes.count()),
        *SEAT_KEY,
    )

    previous_state = lag("held", default=0).over(
        Window.partitionBy(*SEAT_KEY).orderBy("change_date", "priority")
    )
    seat_deltas = states.withColumn("move", col("held") - previous_state)
    daily_deltas = seat_deltas.groupBy("section_id", "change_date").agg(
        F.sum("move").alias("net_change")
    )
    headcount = F.sum("net_change").over(
        Window.partitionBy("section_id").orderBy("change_date")
    )
    daily_headcounts = daily_deltas.select(
        "section_id", "change_date", headcount.alias("headcount"), "net_change"
    )
    return daily_headcounts.filter("change_date IS NOT NULL")
