"""The export job: convert a profile's extracts to CSV outputs with headers.

Each entity is written to ``<output>/entity=<Entity>/`` and replaces the existing output only once complete.
The job keeps no state between runs, so it can simply be rerun after a failure.
"""

import datetime
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    inline,
    length,
    lit,
    struct,
    zeroifnull,
)

from rosterspark.operators.first_rows import union_by_name
from rosterspark.plans.delivery import Delivery
from rosterspark.plans.roster import Roster
from rosterspark.plans.single_files import OrderedRoster, write_single_files
from rosterspark.profiles import ENTITIES, Profile, load_profile
from rosterspark.scratch import Scratch
from rosterspark.session import run_concurrently
from rosterspark.sources import folders
from rosterspark.sources.csv_output import read_csv, read_record_texts, write_csv
from rosterspark.sources.files import ReadOptions
from rosterspark.sources.input_folder import (
    DROPPED_RECORD_COLUMNS,
    get_dropped_records,
    get_folder_records,
)

log = logging.getLogger(__name__)

# The leading underscore makes readers of the sibling entity partitions ignore this folder.
DROPPED_FOLDER = "_dropped_records"


@dataclass(frozen=True)
class ExportReport:
    """The number of records written per entity. A count of zero means the previous output was left in place.

    ``failed_fields`` maps each (entity, field) that was left empty by a failed transform to its error.
    """

    row_counts: Mapping[str, int]
    failed_fields: Mapping[tuple[str, str], str] = field(default_factory=dict)

    @property
    def skipped(self) -> list[str]:
        """The entities whose first source or result was empty."""
        return [entity for entity, count in self.row_counts.items() if count == 0]


def run_export(
    spark: SparkSession,
    profile: Profile | str,
    sources: str | Mapping[str, DataFrame],
    output: str,
    *,
    as_of: datetime.date | None = None,
    strict: bool = False,
    options: ReadOptions | None = None,
    single_files: str | None = None,
) -> ExportReport:
    """Export all five entities.

    ``profile`` is a built-in name, a YAML file or a :class:`Profile`. ``sources`` is a folder of
    delimited files or DataFrames keyed by role. With ``strict``, a missing or unreadable source is an error
    instead of being treated as empty. Records dropped from the files are listed in :data:`DROPPED_FOLDER`.
    If ``single_files`` is set, each entity is also written to that folder as a single file.
    """
    with Scratch(spark) as scratch:
        delivery = open_delivery(
            scratch, profile, sources, as_of=as_of, strict=strict, options=options
        )
        return export_delivery(delivery, scratch, output, single_files)


def open_delivery(
    scratch: Scratch,
    profile: Profile | str,
    sources: str | Mapping[str, DataFrame],
    *,
    as_of: datetime.date | None,
    strict: bool,
    options: ReadOptions | None,
) -> Delivery:
    """Create a delivery from a folder or DataFrames. See :func:`run_export` for the arguments."""
    profile = load_profile(profile) if isinstance(profile, str) else profile
    if isinstance(sources, str):
        return Delivery.from_files(
            scratch, sources, profile, as_of=as_of, strict=strict, options=options
        )
    return Delivery.from_frames(
        scratch.spark, sources, profile, as_of=as_of, strict=strict
    )


def export_delivery(
    delivery: Delivery, scratch: Scratch, output: str, single_files: str | None
) -> ExportReport:
    """Write the entities, the list of dropped records and, if ``single_files`` is set, one file per entity."""
    roster = (
        OrderedRoster(delivery, scratch) if single_files else Roster(delivery, scratch)
    )
    report = write_roster(roster, output)
    _write_dropped_records(delivery, output)
    if single_files:
        write_single_files(roster, single_files)
    return report


def check_folder(
    scratch: Scratch,
    profile: Profile,
    folder: str,
    output: str,
    options: ReadOptions | None = None,
) -> DataFrame:
    """Load a folder's extracts and write the list of dropped records to ``output``, without exporting entities.

    Returns ``file_name, line_no, outcome, fields`` for every data record.
    """
    delivery = Delivery.from_files(scratch, folder, profile, options=options)
    _write_dropped_records(delivery, output)
    return get_folder_records(delivery.files)


def write_roster(
    roster: Roster, output: str, entities: Sequence[str] = ENTITIES
) -> ExportReport:
    """Validate the sources of ``entities``, then write the entities concurrently."""
    delivery = roster.delivery

    def write_entity(plan: tuple[str, DataFrame]) -> tuple[str, int]:
        entity, df = plan
        return entity, write_csv(df, output, entity=lit(entity))

    plans = (
        (entity, roster.output(entity)) for entity in delivery.exportable(entities)
    )
    row_counts = dict(run_concurrently(delivery.spark, write_entity, plans))
    failed_fields = {
        field_key: error
        for field_key, error in delivery.trials.errors.items()
        if error is not None
    }
    report = ExportReport(
        {entity: row_counts.get(entity, 0) for entity in entities}, failed_fields
    )
    for entity, count in report.row_counts.items():
        if count:
            log.info("Wrote %d records to %s", count, entity_folder(output, entity))
        else:
            log.warning("Skipped %s: its first source or its result is empty", entity)
    return report


def entity_folder(output: str, entity: str) -> str:
    """Return the path of an entity's output partition."""
    return f"{output}/entity={entity}"


def written_records(spark: SparkSession, output: str) -> DataFrame:
    """Return ``entity, record`` with the raw CSV text of every data record in an output folder."""
    return (
        read_record_texts(spark, output, "entity string")
        .filter("NOT is_header")
        .select("entity", "record")
    )


def read_dropped_records(spark: SparkSession, output: str) -> DataFrame:
    """Read the list of dropped records that the last export or check wrote to an output folder."""
    dropped_df = read_csv(
        spark, f"{output}/{DROPPED_FOLDER}", list(DROPPED_RECORD_COLUMNS)
    )
    return dropped_df.select(
        *(
            col(name).cast(data_type)
            for name, data_type in DROPPED_RECORD_COLUMNS.items()
        )
    )


def describe_outputs(spark: SparkSession, output: str) -> DataFrame:
    """Return ``entity, header, row_count, distinct_records`` for all five entities, based on the output files."""
    counts_df = (
        read_record_texts(spark, output, "entity string")
        .groupBy("entity", "is_header", "record")
        .count()
        .groupBy("entity", expr("if(is_header, record, NULL) AS header"))
        .agg(expr("sum(count) AS copies"), expr("count(*) AS texts"))
    )
    entities_df = spark.range(1).select(explode(lit(list(ENTITIES))).alias("entity"))
    return (
        counts_df.unionByName(entities_df, allowMissingColumns=True)
        .groupBy("entity")
        .agg(
            expr("min(header) AS header"),
            expr("zeroifnull(sum(copies) FILTER (WHERE header IS NULL)) AS row_count"),
            expr(
                "zeroifnull(sum(texts) FILTER (WHERE header IS NULL)) AS distinct_records"
            ),
        )
    )


def describe_fields(
    spark: SparkSession, output: str, profile: Profile, report: ExportReport
) -> DataFrame:
    """Return ``entity, field_name, failed, filled_rows, max_length`` for each field of the export just written."""

    def describe_entity(entity: str) -> DataFrame:
        columns = {
            f"field_{index}": name
            for index, name in enumerate(profile.entity(entity).fields)
        }
        field_stats = (
            struct(
                lit(entity).alias("entity"),
                lit(name).alias("field_name"),
                lit((entity, name) in report.failed_fields).alias("failed"),
                F.count(column).alias("filled_rows"),
                zeroifnull(F.max(length(column))).alias("max_length"),
            )
            for column, name in columns.items()
        )
        entity_df = read_csv(spark, entity_folder(output, entity), list(columns))
        stats_df = entity_df.agg(array(*field_stats).alias("fields")).select(
            inline("fields")
        )
        return stats_df if report.row_counts[entity] else stats_df.limit(0)

    return union_by_name(
        describe_entity(entity)
        for entity in report.row_counts
        if profile.entity(entity).fields
    )


def _write_dropped_records(delivery: Delivery, output: str) -> None:
    """Write the list of dropped records. Overwrite an earlier list even if nothing was dropped, to avoid stale data."""
    folder = f"{output}/{DROPPED_FOLDER}"
    has_dropped = any(file.dropped_count for file in delivery.files.values())
    if has_dropped or (delivery.files and folders.exists(delivery.spark, folder)):
        write_csv(
            get_dropped_records(delivery.files).orderBy("file_name", "line_no"), folder
        )
