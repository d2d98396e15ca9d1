"""Change detection between consecutive uploads' outputs, for districts that send only full extracts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, bool_and, bool_or, lit, when

from rosterspark.operators.differences import ADDED, REMOVED
from rosterspark.operators.first_rows import union_by_name
from rosterspark.operators.joins import lookup
from rosterspark.operators.sequences import with_sequence_columns
from rosterspark.scratch import Scratch
from rosterspark.sources.csv_output import format_csv_record
from rosterspark.uploads.export import UploadRosters


def diff_rosters(rosters: UploadRosters, scratch: Scratch) -> DataFrame:
    """Return the changed records as ``district_code, upload_id, previous_upload_id, entity, record, change_kind``.

    Each output's distinct CSV records are compared with the district's previous output, skipping uploads that are
    rejected or have no rows for the entity. Every record is emitted as added by its own upload and removed by the
    next, then a single aggregation cancels out the records present in both.
    """

    def to_csv_records(entity: str, rows: DataFrame) -> DataFrame:
        fields = array(*(rows[f"`{name}`"] for name in rows.columns[1:]))
        return rows.select(
            "upload_id",
            lit(entity).alias("entity"),
            format_csv_record(fields).alias("record"),
        )

    records = scratch.table(
        "records", union_by_name(to_csv_records(*output) for output in rosters.outputs)
    )
    outputs = (
        records.select("upload_id", "entity")
        .distinct()
        .join(rosters.admissions, "upload_id")
    )
    versions = with_sequence_columns(
        outputs,
        ["district_code", "entity"],
        ["received_at", "upload_id"],
        ["upload_id"],
    )
    versions = scratch.table(
        "versions",
        versions.select("upload_id", "entity", "district_code", "previous", "next"),
    )
    candidate_changes = lookup(records, versions, ["upload_id", "entity"]).selectExpr(
        "district_code",
        "stack(2, upload_id, previous.upload_id, true, next.upload_id, upload_id, false)"
        " AS (upload_id, previous_upload_id, is_new)",
        "entity",
        "record",
    )
    return (
        candidate_changes.filter("upload_id IS NOT NULL")
        .groupBy("district_code", "upload_id", "previous_upload_id", "entity", "record")
        .agg(
            when(bool_and("is_new"), ADDED)
            .when(~bool_or("is_new"), REMOVED)
            .alias("change_kind")
        )
        .filter("change_kind IS NOT NULL")
    )
