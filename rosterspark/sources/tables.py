"""Read and write extracts, change feeds and uploads stored as Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

# Source roles. Each extract table is named after its role.
SCHEDULE = "student_schedule"
DEMOGRAPHICS = "student_demographic"
STAFF_INFO = "staff_info"
STAFF_ROSTER = "staff_roster"
CONTACTS = "emergency_contacts"
COURSES = "course_info"
CLASS_INFO = "class_info"
EXTRACT_TABLES = (
    SCHEDULE,
    DEMOGRAPHICS,
    STAFF_INFO,
    CONTACTS,
    COURSES,
    CLASS_INFO,
    STAFF_ROSTER,
)

SCHEDULE_CHANGES = "schedule_changes"
DEMOGRAPHIC_UPDATES = "demographic_updates"
UPLOADS = "uploads"
UPLOAD_FILES = "upload_files"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``<folder>/<name>.parquet``, converting empty strings to null."""
    return empty_as_null(spark.read.parquet(f"{folder}/{name}.parquet"))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path``, overwriting any existing table, and read it back."""
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def empty_as_null(df: DataFrame) -> DataFrame:
    """Convert empty strings to null, matching how delimited files are read."""
    return df.selectExpr(
        *(
            f"nullif(`{name}`, '') AS `{name}`" if dtype == "string" else f"`{name}`"
            for name, dtype in df.dtypes
        )
    )
