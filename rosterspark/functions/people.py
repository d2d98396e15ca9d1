"""Column expressions for the roles, statuses and email addresses of students, staff and their families."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, contains, lit, lower, substring_index, when

from rosterspark.functions.text import (
    ColumnOrName,
    if_present,
    is_present,
    is_yes,
    strip,
)

STUDENT = "student"
TEACHER = "teacher"
ADMINISTRATOR = "administrator"
UNKNOWN_ROLE = "unknown"
UNKNOWN_USER = "UNKNOWN_ID"

ACTIVE = "Active"
PRE_REGISTERED = "PreReg"
INACTIVE = "Inactive"
CURRENT_STATUSES = (ACTIVE, PRE_REGISTERED)


def staff_role(teaching_flag: ColumnOrName) -> Column:
    """Return ``teacher`` if the teaching flag is Y, otherwise ``administrator``."""
    return when(is_yes(teaching_flag), TEACHER).otherwise(ADMINISTRATOR)


def enroll_status(status: ColumnOrName) -> Column:
    """Return the trimmed status if it is ``Active`` or ``PreReg``, otherwise ``Inactive``."""
    trimmed_status = strip(status)
    return when(trimmed_status.isin(*CURRENT_STATUSES), trimmed_status).otherwise(
        INACTIVE
    )


def status_from_withdrawal(withdraw_date: ColumnOrName) -> Column:
    """``Inactive`` as soon as anything is entered as the withdraw date, even a future one."""
    return when(is_present(withdraw_date), INACTIVE).otherwise(ACTIVE)


def user_role(staff_id: ColumnOrName, student_id: ColumnOrName) -> Column:
    """Derive the role from whichever ID is populated. The staff ID takes precedence."""
    return (
        when(is_present(staff_id), TEACHER)
        .when(is_present(student_id), STUDENT)
        .otherwise(UNKNOWN_ROLE)
    )


def user_id(staff_id: ColumnOrName, student_id: ColumnOrName) -> Column:
    """Return the untrimmed ID corresponding to :func:`user_role`."""
    return coalesce(if_present(staff_id), if_present(student_id), lit(UNKNOWN_USER))


def mailbox(address: ColumnOrName) -> Column:
    """An email address, trimmed and in lower case; null for text without an ``@``."""
    return when(contains(address, lit("@")), lower(strip(address)))


def email_domain(address: ColumnOrName) -> Column:
    """Return the trimmed, lowercase domain after the last ``@``, or null if there is no ``@``."""
    return when(
        contains(address, lit("@")), lower(strip(substring_index(address, "@", -1)))
    )
