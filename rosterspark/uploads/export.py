"""Export any number of uploads, processing a few large ranges at a time.

Uploads use the same pipeline as a single district, with the upload included in every key.
Work is therefore partitioned by section, class and user, so no task has to process an entire upload.
"""

import logging
from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import islice

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count_if,
    explode,
    expr,
    inline,
    isnull,
    lit,
    posexplode,
    size,
    transform,
    when,
    zeroifnull,
)

from rosterspark.operators.columns import Columns, project, switch
from rosterspark.operators.first_rows import union_by_name
from rosterspark.operators.joins import lookup
from rosterspark.plans.blends import Blends
from rosterspark.plans.classes import all_classes
from rosterspark.plans.delivery import Delivery
from rosterspark.plans.enrollments import all_enrollments
from rosterspark.plans.inputs import ClassInputs
from rosterspark.plans.mapping import map_entity
from rosterspark.plans.roster import derived_fields
from rosterspark.plans.trials import Field
from rosterspark.profiles import CLASSES, ENROLLMENTS, ENTITIES, Profile
from rosterspark.scratch import Scratch
from rosterspark.session import run_concurrently
from rosterspark.sources import folders
from rosterspark.sources.csv_folders import read_csv_folders, write_csv_folders
from rosterspark.sources.extracts import Extract, MixedExtract
from rosterspark.sources.quoting import Quoting
from rosterspark.sources.tables import write_table
from rosterspark.uploads import admission, intake
from rosterspark.uploads.ranges import iter_parsed_ranges
from rosterspark.uploads.rules import UploadRules
from rosterspark.uploads.trials import FAILURE_SCHEMA, UploadTransformValidator

log = logging.getLogger(__name__)

WRITTEN = "written"
SKIPPED = "skipped"
REJECTED = "rejected"
FAILURES_TABLE = "transform_failures"

# The upload determines the profile and year; including them as keys propagates them to every row without a join.
UPLOAD_KEYS = ("upload_id", "profile", "school_year")
# While one range is being planned or committed, the others keep the executors busy.
RANGES_AT_ONCE = 4


class UploadRosters:
    """Builds rosters for the ``uploads`` that pass validation, using each upload's own files and profile.

    ``parsed`` is the materialized output of :func:`admission.parse_expected_files`, called with ``rules.headers``.
    """

    keys = UPLOAD_KEYS

    def __init__(
        self, uploads: DataFrame, parsed: Extract, rules: UploadRules, scratch: Scratch
    ) -> None:
        self.spark = scratch.spark
        self.year = col("school_year")
        self._uploads = uploads
        self._parsed = parsed
        self._rules = rules
        self._scratch = scratch
        self._trials = {
            profile.name: UploadTransformValidator(scratch)
            for profile in rules.distinct
        }

    @classmethod
    def from_files(
        cls, uploads: DataFrame, files: DataFrame, rules: UploadRules, scratch: Scratch
    ) -> "UploadRosters":
        """Build rosters for all ``uploads`` together. Files are read once and parsed without a shuffle."""
        parsed = admission.parse_expected_files(files, rules.profiles, rules.headers)
        return cls(
            uploads,
            MixedExtract(scratch.table("parsed", parsed.rows), parsed.names),
            rules,
            scratch,
        )

    @cached_property
    def admissions(self) -> DataFrame:
        """Validation results from :func:`admission.validate_uploads`, one row per upload."""
        sources = admission.resolve_sources(
            self._uploads, self._parsed, self._rules.profiles
        )
        return self._scratch.table("admissions", admission.validate_uploads(sources))

    @cached_property
    def outputs(self) -> list[tuple[str, DataFrame]]:
        """One ``(entity, rows)`` pair per entity and distinct header. Rows have ``upload_id`` and the output fields."""
        blends = Blends(ClassInputs(self), self._scratch)
        plans = (derive(blends) for derive in (all_classes, all_enrollments))
        materialized = run_concurrently(
            self.spark, lambda rows: self._scratch.table("derived", rows), plans
        )
        derived = dict(zip((CLASSES, ENROLLMENTS), materialized, strict=True))
        return [
            (entity, self._output(entity, profiles, derived.get(entity)))
            for entity in ENTITIES
            for profiles in self._rules.by_header(entity)
        ]

    def failures(self) -> list[DataFrame]:
        """Return the first failing record per upload and field left empty. Call after computing :attr:`outputs`."""
        return [
            table
            for validator in self._trials.values()
            for table in validator.failures()
        ]

    def report(self) -> DataFrame:
        """Return ``upload_id, district_code, received_at, entity, status, row_count, problems`` for all entities."""
        counts = union_by_name(
            rows.select("upload_id", lit(entity).alias("entity"))
            for entity, rows in self.outputs
        )
        status = (
            when(size("problems") > 0, REJECTED)
            .when(isnull("count"), SKIPPED)
            .otherwise(WRITTEN)
        )
        return (
            self.admissions.withColumn("entity", explode(lit(list(ENTITIES))))
            .join(
                counts.groupBy("upload_id", "entity").count(),
                ["upload_id", "entity"],
                "left",
            )
            .withColumns({"status": status, "row_count": zeroifnull("count")})
            .select(
                "upload_id",
                "district_code",
                "received_at",
                "entity",
                "status",
                "row_count",
                "problems",
            )
        )

    def conform(
        self, role: str, build_columns: Callable[[Extract, Profile], Columns]
    ) -> DataFrame:
        """Return all uploads' records for ``role``, each projected to the columns built for its profile."""
        extract = self._extract(
            role,
            [
                profile
                for profile in self._rules.distinct
                if role in profile.class_sources
            ],
        )
        return project(
            extract.rows,
            [*self.keys, "row_no"],
            self._rules.columns(extract, build_columns),
        )

    @cached_property
    def _records(self) -> Extract:
        """Source records of all valid uploads with their upload keys, materialized and partitioned by role."""
        valid_sources = self.admissions.filter("size(problems) = 0").select(
            *self.keys, inline("loaded")
        )
        valid_sources = valid_sources.replace(self._rules.stand_ins, subset=["profile"])
        valid_rows = self._parsed.rows.filter(col("outcome") == intake.KEPT)
        names = self._parsed.names
        records = lookup(
            valid_rows.select("file_id", "row_no", *names.values()),
            valid_sources,
            ["file_id"],
            "inner",
        )
        return MixedExtract(
            self._scratch.table("records", records.drop("file_id"), "source_role"),
            names,
        )

    def _extract(self, role: str, profiles: Sequence[Profile]) -> Extract:
        predicate = (col("source_role") == role) & col("profile").isin(
            [profile.name for profile in profiles]
        )
        return MixedExtract(self._records.rows.filter(predicate), self._records.names)

    def _delivery(self, profile: Profile) -> Delivery:
        def open_file(file: str) -> Extract:
            return self._extract(profile.file_roles[file], [profile])

        validator = self._trials[profile.name]
        return Delivery(
            self.spark,
            profile,
            open_file,
            keys=self.keys,
            year=self.year,
            trials=validator,
        )

    def _output(
        self, entity: str, profiles: Sequence[Profile], derived: DataFrame | None
    ) -> DataFrame:
        deliveries = [self._delivery(profile) for profile in profiles]
        if derived is None:
            return union_by_name(
                map_entity(delivery, entity) for delivery in deliveries
            ).drop("profile", "school_year")
        fields = {
            delivery.profile.name: derived_fields(delivery, entity, derived)
            for delivery in deliveries
        }
        rows = derived.filter(col("profile").isin(*fields))
        return project(rows, ["upload_id"], switch("profile", fields))


def export_uploads(
    uploads: DataFrame,
    files: DataFrame,
    output: str,
    profiles: Sequence[Profile] | None = None,
) -> None:
    """Write ``<output>/rosters/upload_id=<ID>/entity=<Entity>/`` and the table ``<output>/report``.

    An upload with an unknown profile or a missing required column is rejected without affecting the others. If a
    user-defined transform raises an error, its field is left empty for that upload only, and
    :func:`transform_failures` reports the value to fix.
    """

    def write_entity(entity_rows: tuple[str, DataFrame]) -> None:
        entity, rows = entity_rows
        write_csv_folders(
            rows, f"{output}/rosters", upload_id=col("upload_id"), entity=lit(entity)
        )

    def publish(rosters: UploadRosters, _: DataFrame) -> None:
        run_concurrently(rosters.spark, write_entity, rosters.outputs)

    export_in_ranges(
        uploads,
        files,
        UploadRules(profiles),
        publish,
        f"{output}/report",
        f"{output}/{FAILURES_TABLE}",
    )


def written_records(spark: SparkSession, output: str) -> DataFrame:
    """Read the raw CSV text written by :func:`export_uploads` as ``upload_id, entity, is_header, record``."""
    return read_csv_folders(
        spark, f"{output}/rosters", "upload_id bigint, entity string"
    )


def transform_failures(spark: SparkSession, output: str) -> DataFrame:
    """Return the first ``record_no, bad_value`` for each ``upload_id, entity, field_name`` left empty by an error."""
    return _read_failures(spark, f"{output}/{FAILURES_TABLE}")


def describe_fields(
    spark: SparkSession, output: str, fields: Sequence[Field]
) -> DataFrame:
    """Return ``row_count``, ``filled_rows``, ``failed`` and the first failing record per exported upload and field."""
    keys = ["upload_id", "entity"]
    records = written_records(spark, output)
    records = records.filter(col("entity").isin([entity for entity, _ in fields]))
    records = records.withColumn("values", Quoting(",").fields(col("record")))
    names = when(col("is_header"), col("values")).alias("names")
    filled_mask = transform("values", lambda value: value != "").alias("filled")
    # Materialize to avoid scanning the files twice, once for headers and once for records.
    summaries = Scratch(spark).table(
        "summaries", records.groupBy(*keys, names, filled_mask).count()
    )
    headers = summaries.select(*keys, posexplode("names").alias("place", "field_name"))
    indices = headers.filter(
        array_contains(lit(list(map(list, fields))), array("entity", "field_name"))
    ).distinct()
    mask_counts = summaries.filter("names IS NULL")
    count_exprs = (
        expr("sum(count) AS row_count"),
        expr("sum(if(filled[place], count, 0)) AS filled_rows"),
    )
    field_stats = (
        lookup(mask_counts, indices, keys, "inner")
        .groupBy(*keys, "field_name")
        .agg(*count_exprs)
    )
    return lookup(
        field_stats, transform_failures(spark, output), [*keys, "field_name"]
    ).selectExpr(
        *field_stats.columns,
        "record_no IS NOT NULL AS failed",
        "record_no",
        "bad_value",
    )


def export_in_ranges(
    uploads: DataFrame,
    files: DataFrame,
    rules: UploadRules,
    publish: Callable[[UploadRosters, DataFrame], None],
    report_path: str,
    failures_path: str,
) -> None:
    """Call ``publish`` with the rosters and report for each range of uploads, then write the combined report.

    Up to :data:`RANGES_AT_ONCE` ranges run concurrently, so ``publish`` may be called from multiple threads. The
    transform failures table is written if there are any failures, or to overwrite stale ones from an earlier run.
    """
    spark = files.sparkSession

    def export_range(indexed_range: tuple[int, tuple[DataFrame, Extract]]) -> None:
        range_no, (range_uploads, parsed) = indexed_range
        with Scratch(spark) as scratch:
            rosters = UploadRosters(range_uploads, parsed, rules, scratch)
            report = scratch.table("report", rosters.report())
            publish(rosters, report)
            report.write.parquet(f"{staged_reports_path}/range_no={range_no}")
            if failures := rosters.failures():
                union_by_name(failures).write.parquet(
                    f"{staged_failures_path}/range_no={range_no}"
                )

    with Scratch(spark) as shared_scratch:
        staged_reports_path = shared_scratch.path("reports")
        staged_failures_path = shared_scratch.path("failures")
        ranges = enumerate(iter_parsed_ranges(uploads, files, rules, shared_scratch))
        while range_batch := list(islice(ranges, RANGES_AT_ONCE)):
            run_concurrently(spark, export_range, range_batch)
        _write_report(
            spark.read.parquet(staged_reports_path).drop("range_no"), report_path
        )
        if folders.exists(spark, staged_failures_path) or folders.exists(
            spark, failures_path
        ):
            write_table(
                _read_failures(spark, staged_failures_path).drop("range_no"),
                failures_path,
            )


def _read_failures(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FAILURE_SCHEMA).parquet(
        *([path] if folders.exists(spark, path) else [])
    )


def _write_report(report: DataFrame, path: str) -> None:
    """Write the result of :meth:`UploadRosters.report` and warn about rejected uploads and skipped outputs."""
    observation = Observation()
    count_exprs = (
        count_if(col("status") == status).alias(status)
        for status in (REJECTED, SKIPPED)
    )
    write_table(report.observe(observation, *count_exprs), path)
    rejected = observation.get[REJECTED] // len(ENTITIES)
    skipped = observation.get[SKIPPED]
    if rejected or skipped:
        log.warning(
            "Rejected %d uploads and skipped %d outputs of others; see %s",
            rejected,
            skipped,
            path,
        )
