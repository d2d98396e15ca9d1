"""Standard grade codes."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, try_element_at, upper, when

from rosterspark.functions.text import ColumnOrName, as_column, strip

UNGRADED = "UG"

# Maps uppercase raw grade values to Common Education Data Standards (CEDS) codes.
GRADE_CODES: Mapping[str, str] = {
    "INFANT/TODDLER": "IT",
    "PRESCHOOL": "PR",
    "PRE-K": "PK",
    "PREKINDERGARTEN": "PK",
    "TK": "TK",
    "TRANSITIONAL KINDERGARTEN": "TK",
    "KINDERGARTEN": "KG",
    "K": "KG",
    "EL": "KG",
    "KF": "KG",
    **{f"{number}": f"{number:02}" for number in range(1, 14)},
    **{f"{number:02}": f"{number:02}" for number in range(1, 10)},
    "POSTSECONDARY": "PS",
    "UGRADED": "UG",
    "UNGRADED": "UG",
    "UG": "UG",
    "OTHER": "Other",
}


def grade_code(
    raw_grade: ColumnOrName, codes: Mapping[str, str] = GRADE_CODES
) -> Column:
    """Map a raw grade to its standard code. Null and unrecognized values map to ungraded.

    Not idempotent: ``KG``, ``PK``, ``IT``, ``PR`` and ``PS`` are output codes but not lookup keys.
    """
    raw_grade = as_column(raw_grade)
    entries = ", ".join(
        _to_sql_literal(text) for entry in codes.items() for text in entry
    )
    mapped_code = try_element_at(expr(f"map({entries})"), upper(strip(raw_grade)))
    # Map lookups are linear scans, so skip the lookup in the common case where a grade maps to itself.
    identity_codes = [code for raw_value, code in codes.items() if raw_value == code]
    return coalesce(
        when(raw_grade.isin(identity_codes), raw_grade), mapped_code, lit(UNGRADED)
    )


def _to_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
