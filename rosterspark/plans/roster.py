"""The five output entities of a delivery, exposed as lazy DataFrames."""

import datetime
import re
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rosterspark.functions.dates import year_end, year_start
from rosterspark.operators.columns import Columns, project
from rosterspark.plans.blends import Blends
from rosterspark.plans.classes import all_classes
from rosterspark.plans.delivery import Delivery
from rosterspark.plans.enrollments import all_enrollments, student_claims
from rosterspark.plans.inputs import CLASS_HEADERS, ClassInputs
from rosterspark.plans.mapping import PEOPLE_HEADERS, map_entity
from rosterspark.profiles import (
    CLASSES,
    ENROLLMENTS,
    FAMILY,
    STAFF,
    STUDENTS,
    FieldRule,
    Profile,
)
from rosterspark.scratch import Scratch

# Overrides for output fields whose column name is not simply the header in snake case.
_COLUMN_NAMES = {
    "Name": "class_name",
    "Role": "user_role",
    "PreRegSchoolCode": "prereg_school_code",
}


class Roster:
    """The entities exported from a delivery. Properties use snake-case columns; :meth:`output` uses export headers.

    Each entity can be used independently and reads only the sources it needs. Intermediate tables are written to
    ``scratch``. If omitted, the roster creates its own and removes it on :meth:`close` or on leaving a ``with`` block.
    """

    def __init__(self, delivery: Delivery, scratch: Scratch | None = None) -> None:
        self.delivery = delivery
        self.scratch = scratch or Scratch(delivery.spark)
        self._owns_scratch = scratch is None
        self.inputs = ClassInputs(delivery)
        self.blends = Blends(self.inputs, self.scratch)

    @classmethod
    def from_tables(
        cls,
        spark: SparkSession,
        folder: str,
        profile: Profile | None = None,
        as_of: datetime.date | None = None,
    ) -> "Roster":
        """Create a roster from a folder of Parquet extracts. Defaults to the standard profile and today's date."""
        return cls(Delivery.from_tables(spark, folder, profile, as_of=as_of))

    def __enter__(self) -> "Roster":
        return self

    def __exit__(self, *_: object) -> None:
        self.close()

    def close(self) -> None:
        """Delete the intermediate tables, invalidating dependent DataFrames. No-op if the caller owns ``scratch``."""
        if self._owns_scratch:
            self.scratch.close()

    @cached_property
    def students(self) -> DataFrame:
        """One row per demographic record, including duplicates and inactive students."""
        return with_column_names(map_entity(self.delivery, STUDENTS, "row_no"))

    @cached_property
    def staff(self) -> DataFrame:
        """One row per staff record."""
        return with_column_names(map_entity(self.delivery, STAFF, "row_no"))

    @cached_property
    def family(self) -> DataFrame:
        """One row per contact, including contacts with no matching student."""
        return with_column_names(map_entity(self.delivery, FAMILY, "row_no"))

    @cached_property
    def classes(self) -> DataFrame:
        """One row per class: ``class_id, class_name, grade, school_id, class_kind``."""
        return all_classes(self.blends).drop("row_no")

    @cached_property
    def enrollments(self) -> DataFrame:
        """One row per class, user and role: ``class_id, user_id, user_role, school_id``."""
        return all_enrollments(self.blends)

    @cached_property
    def seats(self) -> DataFrame:
        """The ``class_id, user_id`` pairs of student enrollments, including duplicates."""
        return student_claims(self.blends).select("class_id", "user_id")

    def output(self, entity: str) -> DataFrame:
        """Return an entity in its export schema: the profile's fields, in order, named by their headers."""
        if entity not in (CLASSES, ENROLLMENTS):
            return map_entity(self.delivery, entity)
        df = self.classes if entity == CLASSES else self.enrollments
        return project(df, [], derived_fields(self.delivery, entity, df))


def headers_read(profile: Profile) -> set[str]:
    """Return every source header that an export with this profile may read."""
    return {*CLASS_HEADERS, *PEOPLE_HEADERS, *profile.named_headers}


def derived_fields(delivery: Delivery, entity: str, df: DataFrame) -> Columns:
    """Build the declared output columns of Classes or Enrollments. Fields that ``df`` cannot supply are null."""

    def build_column(header: str, rule: FieldRule) -> Column:
        if boundary_fn := {"Start Date": year_start, "End Date": year_end}.get(header):
            is_constant = rule.constant is not None and not rule.academic_year
            return lit(rule.constant) if is_constant else boundary_fn(delivery.year)
        name = column_name(header)
        return col(name) if name in df.columns else lit(None).cast("string")

    return {
        header: build_column(header, rule)
        for header, rule in delivery.profile.entity(entity).fields.items()
    }


def column_name(header: str) -> str:
    """Convert an output header to a column name: ``User ID`` to ``user_id``, ``SchoolCode`` to ``school_code``."""
    return (
        _COLUMN_NAMES.get(header)
        or re.sub(r"(?<=[a-z])(?=[A-Z])|\W+", "_", header).lower()
    )


def with_column_names(df: DataFrame) -> DataFrame:
    """Rename every column of an output using :func:`column_name`."""
    return df.toDF(*map(column_name, df.columns))
