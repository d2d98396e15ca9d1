"""Read and write CSV outputs with headers, stored as folders of part files that are overwritten atomically."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count,
    lit,
    posexplode,
    replace,
    rlike,
    sha2,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from rosterspark.functions.delimited import split_records
from rosterspark.functions.text import ColumnOrName, as_column, enclose
from rosterspark.scratch import Scratch
from rosterspark.sources import folders
from rosterspark.sources.joining import concat_parts

# Fields are written untrimmed, and quoted only if they contain a comma, a quote or a line break.
_CSV_OPTIONS: Mapping[str, str | bool] = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
}
_VERBATIM_OPTIONS: Mapping[str, str | bool] = {
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # Without this, the writer quotes a record that starts with '#' to keep it from being parsed as a comment.
    "comment": '"',
}

RECORDS_PER_FILE = 250_000
NULL_FOLDER = "(none)"
_PLAIN_ID_PATTERN = r"\A[A-Za-z0-9][A-Za-z0-9_-]{0,63}\z"


def write_csv(df: DataFrame, root: str, **subfolders: Column) -> int:
    """Write ``df`` as partitioned CSV to ``<root>/<name>=<value>/...`` and return the row count.

    Uses dynamic partition overwrite: Spark stages the files and commits the partitions once every task has
    succeeded. A failed job leaves no partial output, and partitions with no rows in ``df`` are left unchanged.
    """
    observation = Observation()
    (
        df.withColumns(subfolders)
        .observe(observation, count(lit(1)).alias("rows"))
        .write.options(**_CSV_OPTIONS, **_VERBATIM_OPTIONS)
        .options(partitionOverwriteMode="dynamic", maxRecordsPerFile=RECORDS_PER_FILE)
        .partitionBy(*subfolders)
        .csv(root, mode="overwrite")
    )
    return observation.get["rows"]


def write_csv_file(
    df: DataFrame, sort_cols: Sequence[str], path: str
) -> tuple[int, int, int] | None:
    """Write ``df`` as a single sorted CSV file and return its record count, size in bytes and CRC-32.

    ``sort_cols`` set the row order and are excluded from the output. Tasks sort and format the rows into part files,
    which :func:`concat_parts` concatenates. Sampling the sort's range boundaries takes an extra pass, so materialize
    ``df`` first if it is expensive to compute. If ``df`` is empty, nothing is written and ``None`` is returned.
    """
    spark = df.sparkSession
    headers = [name for name in df.columns if name not in sort_cols]
    lines = df.select(
        *sort_cols,
        format_csv_record(array(*(df[f"`{name}`"] for name in headers))).alias("line"),
    )
    with Scratch(spark, path.rpartition("/")[0]) as scratch:
        staging_dir = scratch.path("parts")
        observation = Observation()
        sorted_lines = (
            lines.orderBy(*sort_cols)
            .select("line")
            .observe(observation, count(lit(1)).alias("rows"))
        )
        sorted_lines.write.option("maxRecordsPerFile", 0).text(
            staging_dir, "none", "\n"
        )
        if not observation.get["rows"]:
            return None
        file_sizes = folders.get_file_sizes(spark, staging_dir)
        part_names = [
            name
            for name, size in file_sizes.items()
            if size and name.startswith("part-")
        ]
        part_sizes = {
            name: file_sizes[name]
            for name in sorted(part_names, key=lambda name: int(name.split("-")[1]))
        }
        header_line = f"{spark.range(1).select(format_csv_record(lit(headers))).first()[0]}\n".encode()
        folders.write_file(spark, f"{staging_dir}/header", header_line)
        part_sizes = {"header": len(header_line), **part_sizes}
        return (
            observation.get["rows"],
            sum(part_sizes.values()),
            concat_parts(spark, staging_dir, part_sizes, path),
        )


def format_csv_record(fields: Column) -> Column:
    """Format an array of fields as a CSV record matching :func:`write_csv` output, without the line terminator."""

    def quote_if_needed(field: Column) -> Column:
        quoted = enclose('"', replace(field, lit('"'), lit('""')), '"')
        return when(field.rlike('[,"\r\n]'), quoted).otherwise(field)

    return array_join(transform(fields, quote_if_needed), ",", "")


def safe_folder_name(text: ColumnOrName) -> Column:
    """Return a portable folder name unique to ``text``. Plain IDs are unchanged and other strings are hashed."""
    is_plain_id = rlike(text, lit(_PLAIN_ID_PATTERN))
    return coalesce(
        when(is_plain_id, as_column(text)),
        enclose("(", sha2(text, 256), ")"),
        lit(NULL_FOLDER),
    )


def read_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read the CSV files under ``path`` into string ``columns``. The result is empty if the path does not exist."""
    schema = StructType([StructField(name, StringType()) for name in columns])
    paths = [path] if folders.exists(spark, path) else []
    return spark.read.options(
        **_CSV_OPTIONS, multiLine=True, recursiveFileLookup=True
    ).csv(paths, schema=schema)


def read_record_texts(spark: SparkSession, root: str, subfolders: str) -> DataFrame:
    """Read the raw text of every record under ``root``, returning ``is_header, record`` and the partition columns.

    ``subfolders`` is the partition schema as a DDL string, e.g. ``entity string``. Each part file is read whole;
    :data:`RECORDS_PER_FILE` keeps the files small.
    """
    schema = f"value string, {subfolders}"
    if folders.has_partitions(spark, root):
        files = spark.read.schema(schema).text(root, wholetext=True)
    else:
        files = spark.createDataFrame([], schema).limit(0)
    return split_csv_records(files)


def split_csv_records(files: DataFrame) -> DataFrame:
    """Explode the file contents in ``value`` into one ``is_header, record`` row per record, keeping the other columns."""
    records = files.select(
        "*", posexplode(split_records("value")).alias("is_header", "record")
    )
    return records.drop("value").withColumn("is_header", col("is_header") == 0)
