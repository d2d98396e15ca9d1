"""Family accounts and mailing lists. An account is an email address, whatever its case and padding."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from rosterspark.functions.people import CURRENT_STATUSES, mailbox
from rosterspark.functions.text import clean, if_present
from rosterspark.operators.first_rows import keep_first
from rosterspark.operators.joins import lookup, salted_join
from rosterspark.plans.roster import Roster


def build_family_accounts(roster: Roster) -> DataFrame:
    """Return one row per email address, with the name from its first record and its total and current student counts."""
    contacts = keep_first(
        _get_email_contacts(roster),
        ["email", "user_id"],
        ["row_no", "first_name", "last_name"],
    )
    current_students = (
        roster.students.filter(col("enroll_status").isin(*CURRENT_STATUSES))
        .select("user_id")
        .distinct()
    )
    accounts = (
        lookup(
            contacts, current_students.withColumn("is_current", lit(True)), ["user_id"]
        )
        .groupBy("email")
        .agg(
            expr("min_by(struct(first_name, last_name), row_no) AS adult"),
            expr("count(user_id) AS student_count"),
            expr("count(is_current) AS current_student_count"),
        )
    )
    name_cols = (
        clean(f"adult.{name}").alias(name) for name in ("first_name", "last_name")
    )
    return accounts.select(
        "email", *name_cols, "student_count", "current_student_count"
    )


def build_class_mailing_lists(roster: Roster) -> DataFrame:
    """Count the students linked to each family email in each class, returning ``class_id, email, student_count``."""
    contacts = _get_email_contacts(roster).select("user_id", "email").distinct()
    class_contacts = salted_join(
        roster.seats.distinct(), contacts, ["user_id"], "class_id"
    )
    return class_contacts.groupBy("class_id", "email").agg(
        expr("count(*) AS student_count")
    )


def _get_email_contacts(roster: Roster) -> DataFrame:
    contacts = roster.family.withColumns(
        {"email": mailbox("email"), "user_id": if_present("student_user_id")}
    )
    return contacts.filter("email IS NOT NULL")
