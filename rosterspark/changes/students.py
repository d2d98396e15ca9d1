"""Apply demographic updates to Students. Each update contains the student's full record after the change."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, equal_null, lit, nvl2, struct

from rosterspark.functions.text import is_present
from rosterspark.operators.differences import ADDED, UPDATED
from rosterspark.operators.first_rows import keep_first, keep_last, union_by_name
from rosterspark.operators.sequences import with_sequence_columns
from rosterspark.plans.delivery import Delivery
from rosterspark.plans.mapping import map_entity
from rosterspark.plans.roster import column_name, with_column_names
from rosterspark.profiles import STUDENTS, Profile, load_profile
from rosterspark.scratch import Scratch
from rosterspark.sources.tables import DEMOGRAPHICS
from rosterspark.sources.upsert_table import UpsertTable

# These columns are null for extract rows, so extract rows sort before any update.
UPDATE_ORDER = ("changed_at", "update_id")
PLACEMENT_COLUMNS = ("school_code", "grade", "homeroom", "enroll_status")


class StudentsTable:
    """A stored Students table with one current row per student."""

    def __init__(
        self, spark: SparkSession, path: str, profile: Profile | None = None
    ) -> None:
        self.profile = profile or load_profile("standard")
        fields = (
            f"{column_name(header)} string"
            for header in self.profile.entity(STUDENTS).fields
        )
        schema = ", ".join([*fields, "update_id bigint", "changed_at timestamp"])
        self._table = UpsertTable(spark, path, schema, ["user_id"], UPDATE_ORDER)

    def load(self, extract: DataFrame) -> None:
        """Load each student's first row from a demographic extract."""
        self._table.upsert(get_initial_records(extract, self.profile))

    def apply(self, updates: DataFrame) -> None:
        """Upsert each student's latest update, tolerating late, out-of-order and duplicate updates."""
        self._table.upsert(get_update_records(updates, self.profile))

    def read(self) -> DataFrame:
        """Return the Students columns and each row's source ``update_id``, which is null for extract rows."""
        return self._table.read().drop("changed_at")


def get_initial_records(extract: DataFrame, profile: Profile) -> DataFrame:
    """Map each student's first extract row to the Students schema, with null ``changed_at`` and ``update_id``."""
    students = _map_to_students(extract, profile, "row_no")
    value_columns = [
        name for name in students.columns if name not in ("row_no", "user_id")
    ]
    null_update_columns = {
        "changed_at": lit(None).cast("timestamp"),
        "update_id": lit(None).cast("bigint"),
    }
    return keep_first(students, ["user_id"], value_columns).withColumns(
        null_update_columns
    )


def get_update_records(updates: DataFrame, profile: Profile) -> DataFrame:
    """Map each update to the Students schema, keeping its ``changed_at`` and ``update_id``."""
    return _map_to_students(
        updates.withColumn("row_no", col("update_id")), profile, *UPDATE_ORDER
    )


def compute_student_delta(
    extract: DataFrame, updates: DataFrame, profile: Profile
) -> DataFrame:
    """Return the added and updated Students rows with their ``change_kind``, excluding reverted updates."""
    fields = [column_name(header) for header in profile.entity(STUDENTS).fields]
    value_columns = [name for name in fields if name != "user_id"]
    before = get_initial_records(extract, profile).select(
        "user_id", struct(*value_columns).alias("before")
    )
    after = keep_last(
        get_update_records(updates, profile), ["user_id"], value_columns, UPDATE_ORDER
    )
    delta = after.join(before, "user_id", "left").filter(
        ~equal_null("before", struct(*value_columns))
    )
    return delta.select(
        *fields, nvl2("before", lit(UPDATED), lit(ADDED)).alias("change_kind")
    )


def build_placement_history(
    extract: DataFrame, updates: DataFrame, profile: Profile, scratch: Scratch
) -> DataFrame:
    """Build an SCD Type 2 history with one row per version of a student's school, grade, homeroom and status.

    ``valid_from`` is null for the version from the extract, and ``valid_to`` is null for the current version.
    """
    key_columns = ["user_id"]
    time_columns = ["changed_at"]
    initial_placements = keep_first(
        _map_to_students(extract, profile, "row_no"), key_columns, PLACEMENT_COLUMNS
    )
    deduplicated_updates = keep_last(
        get_update_records(updates, profile),
        key_columns + time_columns,
        PLACEMENT_COLUMNS,
        ["update_id"],
    )
    records = with_sequence_columns(
        union_by_name([initial_placements, deduplicated_updates]),
        key_columns,
        time_columns,
        PLACEMENT_COLUMNS,
    )

    placement_changes = records.filter(
        ~equal_null("previous", struct(*PLACEMENT_COLUMNS))
    ).select(*key_columns, *time_columns, *PLACEMENT_COLUMNS)
    periods = with_sequence_columns(
        scratch.table("moves", placement_changes),
        key_columns,
        time_columns,
        time_columns,
    )
    return periods.selectExpr(
        "user_id AS student_number",
        "CAST(position AS int) AS version_no",
        *PLACEMENT_COLUMNS,
        "changed_at AS valid_from",
        "next.changed_at AS valid_to",
    )


def _map_to_students(
    records: DataFrame, profile: Profile, *passthrough_columns: str
) -> DataFrame:
    delivery = Delivery.from_frames(
        records.sparkSession, {DEMOGRAPHICS: records}, profile
    )
    return with_column_names(
        map_entity(delivery, STUDENTS, *passthrough_columns)
    ).filter(is_present("user_id"))
