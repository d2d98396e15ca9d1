"""The holdout set: students excluded from training so that model accuracy can be evaluated."""

from pyspark.sql import Column
from pyspark.sql.functions import substring

HOLDOUT_ID_SUFFIXES = ("0", "5")


def is_held_out(student_id_col: str) -> Column:
    """Flag about 20% of students as held out. The split is deterministic across runs and tables."""
    return substring(student_id_col, -1, 1).isin(*HOLDOUT_ID_SUFFIXES)
