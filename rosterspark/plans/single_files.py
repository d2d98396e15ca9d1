"""Write the roster as five plain CSV files for upload, byte-identical regardless of how the sources are stored."""

from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame

from rosterspark.operators.columns import project
from rosterspark.operators.first_rows import keep_first, union_with_priority
from rosterspark.plans import enrollments
from rosterspark.plans.classes import HOMEROOM, all_classes
from rosterspark.plans.mapping import map_entity
from rosterspark.plans.roster import Roster, derived_fields
from rosterspark.profiles import CLASSES, ENROLLMENTS
from rosterspark.session import run_concurrently
from rosterspark.sources.csv_output import write_csv_file

_MANIFEST = pa.schema(
    {
        "file_name": pa.string(),
        **dict.fromkeys(("row_count", "byte_count", "checksum"), pa.int64()),
    }
)
_SORT_COLUMNS = ("priority", "session_key", "row_no")


class OrderedRoster(Roster):
    """A roster that retains the sort columns needed for deterministic row order.

    Classes and Enrollments are materialized once and reused for both part-file and single-file output.
    """

    @cached_property
    def classes(self) -> DataFrame:
        return self._ordered_classes.drop(*_SORT_COLUMNS)

    @cached_property
    def enrollments(self) -> DataFrame:
        return self._ordered_enrollments.drop(*_SORT_COLUMNS)

    def ordered(self, entity: str) -> DataFrame:
        """Return an entity's sort columns followed by its output fields."""
        if entity not in (CLASSES, ENROLLMENTS):
            return map_entity(self.delivery, entity, "row_no")
        df = self._ordered_classes if entity == CLASSES else self._ordered_enrollments
        sort_columns = [key for key in _SORT_COLUMNS if key in df.columns]
        return project(
            df,
            sort_columns,
            derived_fields(self.delivery, entity, df.drop(*sort_columns)),
        )

    @cached_property
    def _ordered_classes(self) -> DataFrame:
        df = all_classes(self.blends)
        return self.scratch.table(
            "classes", df.withColumn("priority", df.class_kind != HOMEROOM)
        )

    @cached_property
    def _ordered_enrollments(self) -> DataFrame:
        candidate_dfs = [
            self.inputs.if_scheduled(
                enrollments.homeroom_student_candidates(self.inputs)
            ),
            self.inputs.if_scheduled(
                enrollments.homeroom_teacher_candidates(self.inputs)
            ),
            enrollments.subject_student_candidates(self.blends),
            enrollments.blend_teacher_candidates(self.blends, "session_key"),
            enrollments.subject_teacher_candidates(self.blends),
        ]
        df = keep_first(
            union_with_priority(candidate_dfs),
            enrollments.ENROLLMENT_KEY,
            [*_SORT_COLUMNS, "school_id"],
            _SORT_COLUMNS,
        )
        return self.scratch.table("enrollments", df)


def write_single_files(roster: OrderedRoster, folder: str) -> DataFrame:
    """Write ``<folder>/<Entity>.csv`` files and return a manifest of ``file_name, row_count, byte_count, checksum``.

    Records are ordered by the first source row that produces them. Classes lists homerooms first. Enrollments lists
    homeroom students, homeroom teachers, subject students, blend teachers by session, then subject teachers. The
    checksum is the file's CRC-32. Empty entities are skipped, leaving any existing file in place.
    """

    def write_file(task: tuple[str, DataFrame]) -> dict | None:
        file_name, df = task
        file_stats = write_csv_file(
            df,
            [key for key in _SORT_COLUMNS if key in df.columns],
            f"{folder}/{file_name}",
        )
        return file_stats and dict(
            zip(_MANIFEST.names, (file_name, *file_stats), strict=True)
        )

    spark = roster.delivery.spark
    write_tasks = (
        (f"{entity}.csv", roster.ordered(entity))
        for entity in roster.delivery.exportable()
    )
    manifest_entries = list(
        filter(None, run_concurrently(spark, write_file, write_tasks))
    )
    return spark.createDataFrame(pa.Table.from_pylist(manifest_entries, _MANIFEST))
