"""Queries that run the export, or its individual steps, on a folder of Parquet extracts.

Every function takes the Spark session and the input folder. Functions that write use ``output`` if given,
and a scratch folder otherwise.
"""

from pyspark.sql import DataFrame, SparkSession

from rosterspark.functions import checked, people
from rosterspark.functions.text import truncate_text, to_number
from rosterspark.plans import blends, classes, enrollments, variants
from rosterspark.plans.export import (
    describe_fields,
    entity_folder,
    write_roster,
    written_records,
)
from rosterspark.plans.mapping import student_status
from rosterspark.plans.roster import Roster, column_name
from rosterspark.plans.single_files import OrderedRoster, write_single_files
from rosterspark.plans.table_folder import Folder, load_roster
from rosterspark.profiles import (
    CLASSES,
    ENROLLMENTS,
    FAMILY,
    STAFF,
    STUDENTS,
    load_example,
    load_profile,
)
from rosterspark.scratch import resolve_output_folder
from rosterspark.sources.csv_output import read_csv
from rosterspark.sources.extracts import Extract
from rosterspark.sources.tables import COURSES, DEMOGRAPHICS, SCHEDULE, read_table


def roster_export_custom_profile(
    spark: SparkSession, folder: Folder, output: str | None = None
) -> DataFrame:
    """Export all entities with the custom profile, and return each written record's CSV text."""
    output = resolve_output_folder(spark, output)
    with load_roster(spark, folder, load_profile("custom")) as roster:
        write_roster(roster, output)
    return written_records(spark, output)


def roster_file_delivery(
    spark: SparkSession, folder: Folder, output: str | None = None
) -> DataFrame:
    """Write each entity as one reproducible CSV file, and return a manifest with sizes and checksums."""
    with OrderedRoster(load_roster(spark, folder).delivery) as roster:
        return write_single_files(roster, resolve_output_folder(spark, output))


def profile_field_report(
    spark: SparkSession, folder: Folder, output: str | None = None
) -> DataFrame:
    """Export with transforms that reject invalid values, and report failures and completeness per field."""
    output = resolve_output_folder(spark, output)
    profile = load_example("checked_fields")
    for transform in (checked.school_number, checked.email_address):
        profile = profile.with_transform(transform.__name__, transform)
    with load_roster(spark, folder, profile) as roster:
        return describe_fields(
            spark, output, roster.delivery.profile, write_roster(roster, output)
        )


def students_export(
    spark: SparkSession, folder: Folder, output: str | None = None
) -> DataFrame:
    """Write and return Students: every demographic record, with its grade code and status."""
    return _export_entity(
        spark, folder, STUDENTS, resolve_output_folder(spark, output)
    ).students.drop("row_no")


def staff_export(
    spark: SparkSession, folder: Folder, output: str | None = None
) -> DataFrame:
    """Write and return Staff: every staff record, classified as a teacher or an administrator."""
    return _export_entity(
        spark, folder, STAFF, resolve_output_folder(spark, output)
    ).staff.drop("row_no")


def family_export(
    spark: SparkSession, folder: Folder, output: str | None = None
) -> DataFrame:
    """Write and return Family: every contact, linked to a student number."""
    return _export_entity(
        spark, folder, FAMILY, resolve_output_folder(spark, output)
    ).family.drop("row_no")


def classes_export(
    spark: SparkSession, folder: Folder, output: str | None = None
) -> DataFrame:
    """Write and return Classes. A blend's grade is the empty string."""
    return _export_and_read_entity(
        spark, folder, CLASSES, resolve_output_folder(spark, output)
    ).fillna({"grade": ""})


def enrollments_export(
    spark: SparkSession, folder: Folder, output: str | None = None
) -> DataFrame:
    """Write and return Enrollments."""
    return _export_and_read_entity(
        spark, folder, ENROLLMENTS, resolve_output_folder(spark, output)
    )


def enrollments_by_school(
    spark: SparkSession, folder: Folder, output: str | None = None
) -> DataFrame:
    """Write Enrollments partitioned by school, and return a manifest of the partitions."""
    roster = load_roster(spark, folder)
    output = resolve_output_folder(spark, output)
    variants.write_by_school(roster, output)
    return variants.build_school_manifest(spark, output, roster.delivery.profile)


def enrollments_custom_homeroom_grades(
    spark: SparkSession, folder: Folder
) -> DataFrame:
    """Return enrollments for a district whose homerooms end with grade 3."""
    return load_roster(spark, folder, load_example("early_homerooms")).enrollments


def active_enrollments(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return enrollments filtered to current students, known staff and classes that still have students."""
    return variants.get_active_enrollments(load_roster(spark, folder))


def school_year_dates(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return the school year and its dates, derived from the schedule or, as a fallback, the as-of date."""
    return load_roster(spark, folder).delivery.school_year()


def section_grades(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return each section's representative grade for blend detection and its number of distinct grades."""
    return blends.get_section_grades(load_roster(spark, folder).inputs)


def course_titles(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return one title per course code, both in full and truncated like a class name."""
    return blends.get_course_titles(load_roster(spark, folder).inputs).withColumn(
        "short_title", truncate_text("title")
    )


def timetable_sessions(spark: SparkSession, folder: Folder) -> DataFrame:
    """Group meetings by school, teacher and time slot, and flag sessions that span multiple grades."""
    return blends.build_sessions(load_roster(spark, folder).inputs)


def blended_classes(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return every blend with its name, grades, school and sections."""
    blends_df = load_roster(spark, folder).blends.classes_with_sections()
    return blends_df.select(
        "class_id", "class_name", "grades", "school_id", "section_ids"
    )


def section_class_ids(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return each section's exported class ID and the number of blends that include it."""
    roster = load_roster(spark, folder)
    sections_df = roster.inputs.schedule.select("section_id").union(
        roster.inputs.meetings.select("section_id")
    )
    # Both sides have one row per section, so there is no key skew and a plain join reuses their partitioning.
    joined_df = (
        sections_df.filter("section_id IS NOT NULL")
        .distinct()
        .join(roster.blends.sections(), "section_id", "left")
    )
    return blends.with_class_ids(joined_df, roster.inputs.year).select(
        "section_id", "class_id", "blend_count"
    )


def blend_memberships(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return each blend's sections and whether each is assigned to that blend or to another."""
    return load_roster(spark, folder).blends.memberships()


def homeroom_classes(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return one class per school and homeroom."""
    return classes.build_homeroom_classes(load_roster(spark, folder).inputs).drop(
        "class_kind", "row_no"
    )


def subject_classes(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return one class per section or blend outside the homeroom grades."""
    return classes.build_subject_classes(load_roster(spark, folder).blends).drop(
        "class_kind", "row_no"
    )


def primary_teacher_class_names(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return subject class names that include the teacher only if flagged as primary."""
    roster = load_roster(spark, folder, load_example("primary_teacher"))
    return classes.build_subject_classes(roster.blends).select("class_id", "class_name")


def homeroom_enrollments(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return enrollments for students in the homeroom grades and at most one teacher per homeroom."""
    inputs = load_roster(spark, folder).inputs
    candidates_df = enrollments.homeroom_student_candidates(inputs).union(
        enrollments.homeroom_teacher_candidates(inputs)
    )
    return enrollments.deduplicate_enrollments(inputs, candidates_df)


def subject_student_enrollments(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return section and blend enrollments for students outside the homeroom grades."""
    roster = load_roster(spark, folder)
    return enrollments.deduplicate_enrollments(
        roster.inputs, enrollments.subject_student_candidates(roster.blends)
    )


def subject_teacher_enrollments(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return enrollments for the scheduled teachers of unblended sections."""
    roster = load_roster(spark, folder)
    return enrollments.deduplicate_enrollments(
        roster.inputs, enrollments.subject_teacher_candidates(roster.blends)
    )


def blend_teacher_enrollments(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return enrollments for each blend's teachers, including co-teachers from other time slots."""
    roster = load_roster(spark, folder)
    return enrollments.deduplicate_enrollments(
        roster.inputs, enrollments.blend_teacher_candidates(roster.blends)
    )


def staff_source_ids(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return Staff enriched with the personnel-system ID from a second staff source."""
    return load_roster(spark, folder, load_example("personnel_ids")).staff


def student_email_templates(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return each student's email address as rendered by four different templates."""
    return load_roster(spark, folder, load_example("email_templates")).students


def profile_field_mapping(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return Staff mapped by a profile that uses every field rule type and a user-defined transform."""
    profile = load_example("staff_accounts").with_transform(
        "email_domain", people.email_domain
    )
    return load_roster(spark, folder, profile).staff.drop("row_no")


def student_status_fallback(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return each student's status when the extract has both status columns, only the withdraw date, or neither."""
    demographics_df = read_table(spark, folder, DEMOGRAPHICS)
    schema_variants = {
        "with_status": demographics_df,
        "with_withdraw_date": demographics_df.drop("enrolment_status"),
        "with_neither": demographics_df.drop("enrolment_status", "withdraw_date"),
    }
    status_cols = (
        student_status(Extract.of(df)).alias(name)
        for name, df in schema_variants.items()
    )
    return demographics_df.select("row_no", *status_cols)


def schedule_user_roles(spark: SparkSession, folder: Folder) -> DataFrame:
    """Derive a single user ID and role from each schedule row."""
    return read_table(spark, folder, SCHEDULE).select(
        "row_no",
        people.user_id("teacher_id", "student_id").alias("user_id"),
        people.user_role("teacher_id", "student_id").alias("user_role"),
    )


def course_credit_numbers(spark: SparkSession, folder: Folder) -> DataFrame:
    """Parse each course's free-text credit value as a number, defaulting to 0 if it is not numeric."""
    return read_table(spark, folder, COURSES).select(
        "row_no", to_number("credit_value").alias("credit")
    )


def _export_entity(
    spark: SparkSession, folder: Folder, entity: str, output: str
) -> Roster:
    roster = load_roster(spark, folder)
    write_roster(roster, output, [entity])
    return roster


def _export_and_read_entity(
    spark: SparkSession, folder: Folder, entity: str, output: str
) -> DataFrame:
    """Export an entity and read it back, which is cheaper than recomputing it."""
    with _export_entity(spark, folder, entity, output) as roster:
        fields = roster.delivery.profile.entity(entity).fields
    return read_csv(
        spark, entity_folder(output, entity), [column_name(header) for header in fields]
    )
