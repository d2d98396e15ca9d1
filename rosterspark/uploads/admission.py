"""Match each upload's files to its profile and validate the upload for export."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    flatten,
    from_json,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    map_from_entries,
    min_by,
    nvl2,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from rosterspark.functions.dates import stated_year, utc_date
from rosterspark.operators.first_rows import keep_last
from rosterspark.operators.sequences import with_sequence_columns
from rosterspark.plans.school_year import YEAR_HEADER, school_year_columns
from rosterspark.profiles import Profile
from rosterspark.sources.extracts import Extract
from rosterspark.sources.files import EMPTY, LOADED, MISSING, UNREADABLE
from rosterspark.uploads import intake

UNKNOWN_PROFILE = "unknown_profile"

# A source is flagged as shrunk if its row count falls below this fraction of its count in the previous upload.
SHRINK_RATIO_THRESHOLD = 0.5

_UPLOAD_COLUMNS = ("upload_id", "district_code", "received_at", "profile")
_EXPECTED_SOURCES_TYPE = "array<struct<source_role: string, file_name: string, year_rank: int, required: array<array<string>>>>"


def parse_expected_files(
    files: DataFrame,
    profiles: Sequence[Profile],
    headers: Iterable[str] = (),
    *extra_cols: str,
) -> Extract:
    """Parse the files whose names any profile expects, extracting the school year and the given ``headers``."""
    file_names = {file for profile in profiles for file in profile.file_roles}
    return intake.extract_files(
        files, sorted(file_names), {YEAR_HEADER, *headers}, *extra_cols
    )


def resolve_sources(
    uploads: DataFrame, parsed: Extract, profiles: Sequence[Profile]
) -> DataFrame:
    """Return one row per upload and source role, given the output of :func:`parse_expected_files`.

    Each row has the upload's columns, its ``profile`` (null if unknown), the ``file_id`` of the latest file with the
    expected name, and that file's ``status`` and ``row_count``. The checks in this module take it as ``sources``.
    """
    name_col = lower("profile_name")
    expected = uploads.withColumn(
        "profile", when(name_col.isin([profile.name for profile in profiles]), name_col)
    )
    expected = expected.select(*_UPLOAD_COLUMNS, inline(_expected_sources(profiles)))
    status = (
        when(isnull("profile"), UNKNOWN_PROFILE)
        .when(isnull("file_id"), MISSING)
        .when(~col("readable"), UNREADABLE)
        .when(col("row_count") == 0, EMPTY)
        .otherwise(LOADED)
    )
    joined = expected.join(
        _summarize_latest_files(parsed), ["upload_id", "file_name"], "left"
    )
    return joined.withColumns({"status": status, "row_count": zeroifnull("row_count")})


def missing_columns(sources: DataFrame) -> DataFrame:
    """Return ``upload_id, source_role, column_name`` for each required header missing from a loaded source."""
    return sources.select(
        "upload_id", "source_role", explode(_missing_headers()).alias("column_name")
    )


def validate_uploads(sources: DataFrame) -> DataFrame:
    """Return one row per upload with its school year columns, ``loaded`` sources and validation ``problems``.

    An upload is exported only if ``problems`` is empty.
    """
    errors = transform(
        _missing_headers(), lambda header: concat_ws(" lacks ", "source_role", header)
    )
    source_year = stated_year("first_year")
    uploads = sources.groupBy(*_UPLOAD_COLUMNS).agg(
        min_by(source_year, when(isnotnull(source_year), col("year_rank"))).alias(
            "stated"
        ),
        collect_list(
            when(col("status") == LOADED, struct("source_role", "file_id"))
        ).alias("loaded"),
        sort_array(flatten(collect_list(errors))).alias("lacks"),
    )
    return uploads.select(
        *_UPLOAD_COLUMNS,
        *school_year_columns(col("stated"), utc_date("received_at")),
        "loaded",
        nvl2("profile", "lacks", array(lit(UNKNOWN_PROFILE))).alias("problems"),
    )


def detect_volume_drift(sources: DataFrame) -> DataFrame:
    """Compare each source's ``row_count`` with the district's previous upload, flagging large drops as ``shrunk``."""
    counts = map_from_entries(collect_list(struct("source_role", "row_count")))
    uploads = (
        sources.filter("profile IS NOT NULL")
        .groupBy(*_UPLOAD_COLUMNS)
        .agg(counts.alias("counts"))
    )
    ordered = with_sequence_columns(
        uploads,
        ["district_code"],
        ["received_at", "upload_id"],
        ["upload_id", "counts"],
    )
    return ordered.select(
        "*", explode("counts").alias("source_role", "row_count")
    ).selectExpr(
        "upload_id",
        "source_role",
        "district_code",
        "row_count",
        "previous.upload_id AS previous_upload_id",
        "previous.counts[source_role] AS previous_row_count",
        f"coalesce(row_count < {SHRINK_RATIO_THRESHOLD} * previous.counts[source_role], false) AS shrunk",
    )


def _expected_sources(profiles: Sequence[Profile]) -> Column:
    """Return the sources expected by each row's ``profile``, or just the roles if the profile is unknown."""

    def build_source_specs(profile: Profile) -> list[dict]:
        year_ranks = {
            file: rank for rank, file in enumerate(profile.year_sources.values())
        }
        return [
            {
                "source_role": role,
                "file_name": file,
                "year_rank": year_ranks.get(file),
                "required": profile.required_headers(file),
            }
            for file, role in profile.file_roles.items()
        ]

    specs_json = json.dumps(
        {profile.name: build_source_specs(profile) for profile in profiles}
    )
    roles = sorted(
        {role for profile in profiles for role in profile.file_roles.values()}
    )
    return coalesce(
        try_element_at(
            from_json(lit(specs_json), f"map<string, {_EXPECTED_SOURCES_TYPE}>"),
            "profile",
        ),
        from_json(
            lit(json.dumps([{"source_role": role} for role in roles])),
            _EXPECTED_SOURCES_TYPE,
        ),
    )


def _summarize_latest_files(parsed: Extract) -> DataFrame:
    """Summarize the latest file for each upload and file name. Only the summaries are shuffled."""
    summaries = (
        parsed.rows.withColumns(
            {
                "is_kept": col("outcome") == intake.KEPT,
                "year": parsed.column(YEAR_HEADER),
            }
        )
        .groupBy("file_id", "upload_id", "file_name")
        .agg(
            expr("count_if(is_kept) AS row_count"),
            expr("count(column_names) > 0 AS readable"),
            expr("any_value(column_names, true) AS column_names"),
            expr(
                "min_by(year, row_no) FILTER (WHERE is_kept AND year IS NOT NULL) AS first_year"
            ),
        )
    )
    summary_cols = ["file_id", "row_count", "readable", "column_names", "first_year"]
    return keep_last(summaries, ["upload_id", "file_name"], summary_cols, ["file_id"])


def _missing_headers() -> Column:
    missing = F.filter(
        "required", lambda headers: ~arrays_overlap(headers, "column_names")
    )
    return when(col("status") == LOADED, transform(missing, lambda headers: headers[0]))
