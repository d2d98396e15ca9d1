"""Map Students, Staff and Family using the profile's field rules, with one output row per source record."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, when

from rosterspark.functions.classes import append_year_suffix
from rosterspark.functions.dates import year_end, year_start
from rosterspark.functions.people import enroll_status, status_from_withdrawal
from rosterspark.functions.templates import render_template, extract_placeholders
from rosterspark.operators.columns import project
from rosterspark.operators.first_rows import keep_first
from rosterspark.operators.joins import lookup
from rosterspark.plans.delivery import Delivery
from rosterspark.profiles import STAFF, STUDENTS
from rosterspark.sources.extracts import Extract

log = logging.getLogger(__name__)

STATUS_HEADER = "enrolment status"
WITHDRAWAL_HEADER = "withdraw date"
SOURCE_ID_HEADER = "staff sourceid"

# Headers this module reads even if the profile does not reference them.
PEOPLE_HEADERS = (STATUS_HEADER, WITHDRAWAL_HEADER, SOURCE_ID_HEADER)

_STATUS_FIELD = (STUDENTS, "EnrollStatus")


def map_entity(delivery: Delivery, entity: str, *extra_cols: str) -> DataFrame:
    """Select the delivery keys, the ``extra_cols`` from the source, then the entity's fields in declared order.

    All fields are strings. A rule that cannot be applied produces nulls and logs a warning.
    """
    primary_file, *other_files = delivery.profile.entity(entity).files
    extract = delivery.extract(primary_file)
    if entity == STAFF and other_files:
        extract = _with_source_ids(delivery, extract, delivery.extract(other_files[0]))
    fields = {
        name: _field(delivery, extract, entity, name)
        for name in delivery.profile.entity(entity).fields
    }
    return project(
        delivery.trials.flagged(entity, extract.rows),
        [*delivery.keys, *extra_cols],
        fields,
    )


def student_status(extract: Extract) -> Column:
    """The status column if the file has one, else the withdraw date; with neither, everyone is active."""
    if extract.lacks(STATUS_HEADER) and extract.lacks(WITHDRAWAL_HEADER):
        log.warning(
            "There is neither %r nor %r, so all students are active",
            STATUS_HEADER,
            WITHDRAWAL_HEADER,
        )
    fallback_status = status_from_withdrawal(extract.column(WITHDRAWAL_HEADER))
    return when(
        extract.has(STATUS_HEADER), enroll_status(extract.column(STATUS_HEADER))
    ).otherwise(fallback_status)


def _field(
    delivery: Delivery, extract: Extract, entity: str, field_name: str
) -> Column:
    rule = delivery.profile.rule(entity, field_name)
    if (entity, field_name) == _STATUS_FIELD:
        return student_status(extract)
    if rule.template:
        return _render_template(extract, field_name, rule.template)
    if rule.constant is not None:
        return lit(rule.constant)
    if rule.academic_year:
        return (
            year_start(delivery.year)
            if field_name == "Start Date"
            else year_end(delivery.year)
        )
    if rule.column is None or extract.lacks(rule.column):
        return _null_field(
            entity, field_name, f"the source has no column {rule.column!r}"
        )
    if rule.append_year:
        return append_year_suffix(extract.column(rule.column), delivery.year)
    if rule.transform:
        return _apply_transform(delivery, extract, entity, field_name)
    return extract.column(rule.column)


def _render_template(extract: Extract, field_name: str, template: str) -> Column:
    placeholders = extract_placeholders(template)
    if missing_cols := [
        placeholder for placeholder in placeholders if extract.lacks(placeholder)
    ]:
        log.warning(
            "%s is left empty: the source has no column for the template slots %s",
            field_name,
            missing_cols,
        )
    rendered = render_template(template, extract.column)
    for placeholder in placeholders:
        rendered = when(extract.has(placeholder), rendered).otherwise("")
    return rendered


def _apply_transform(
    delivery: Delivery, extract: Extract, entity: str, field_name: str
) -> Column:
    rule = delivery.profile.rule(entity, field_name)
    transform = delivery.profile.transforms.get(rule.transform)
    if transform is None:
        return _null_field(
            entity, field_name, f"no transform is called {rule.transform!r}"
        )
    if rule.transform in delivery.profile.user_transforms:
        return delivery.trials.transformed(
            (entity, field_name), extract, rule.column, transform
        )
    return when(extract.has(rule.column), transform(extract.column(rule.column)))


def _null_field(entity: str, field_name: str, reason: str) -> Column:
    log.warning("%s is left empty in %s: %s", field_name, entity, reason)
    return lit(None).cast("string")


def _with_source_ids(delivery: Delivery, staff: Extract, roster: Extract) -> Extract:
    """Enrich staff records with the personnel-system ID from each teacher's first roster row."""
    if roster.lacks(SOURCE_ID_HEADER):
        return staff
    teacher_key = delivery.profile.teacher_key
    join_keys = [*delivery.keys, "roster_key"]
    roster_df = roster.rows.withColumns(
        {
            "roster_key": roster.column(teacher_key),
            "roster_source_id": roster.column(SOURCE_ID_HEADER),
        }
    )
    source_ids_df = keep_first(roster_df, join_keys, ["roster_source_id"])
    joined_df = lookup(
        staff.rows.withColumn("roster_key", staff.column(teacher_key)),
        source_ids_df,
        join_keys,
    )
    return staff.extended(joined_df, SOURCE_ID_HEADER, "roster_source_id")
