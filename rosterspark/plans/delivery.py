"""A delivery: the source extracts for one export, together with their profile."""

import datetime
import logging
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from rosterspark.functions.dates import SCHOOL_YEAR_START_MONTH
from rosterspark.operators.columns import Columns, project
from rosterspark.plans.school_year import find_school_year, summarize_source
from rosterspark.plans.trials import TransformValidator
from rosterspark.profiles import CLASSES, ENROLLMENTS, ENTITIES, Profile, load_profile
from rosterspark.scratch import Scratch
from rosterspark.sources import folders
from rosterspark.sources.extracts import Extract
from rosterspark.sources.files import MISSING, UNREADABLE, LoadedFile, ReadOptions
from rosterspark.sources.input_folder import load_folder
from rosterspark.sources.tables import SCHEDULE, STAFF_INFO, empty_as_null, read_table

log = logging.getLogger(__name__)


class SourceError(RuntimeError):
    """Raised when a missing or invalid source prevents the export."""


class Delivery:
    """Source extracts, opened lazily and cached by file name.

    A missing or unreadable source is treated as empty, unless it was opened with ``strict``.
    ``as_of`` replaces today's date when no source specifies the school year, and ``year`` overrides the year.
    If the extracts contain multiple deliveries, ``keys`` lists the columns that identify each one.

    ``files`` holds the load result of each delimited file. ``trials`` validates user transforms and records errors.
    """

    def __init__(
        self,
        spark: SparkSession,
        profile: Profile,
        open_file: Callable[[str], Extract],
        *,
        as_of: datetime.date | None = None,
        year: Column | None = None,
        keys: tuple[str, ...] = (),
        trials: TransformValidator | None = None,
    ) -> None:
        self.spark = spark
        self.profile = profile
        self.extract = cache(open_file)
        self.keys = keys
        self.files: Mapping[str, LoadedFile] = {}
        self.trials = trials or TransformValidator()
        self._facts = cache(
            lambda file: summarize_source(self._source(file), profile).first()
        )
        self._as_of = as_of or datetime.date.today()
        self._year = year

    @classmethod
    def from_files(
        cls,
        scratch: Scratch,
        folder: str,
        profile: Profile,
        *,
        as_of: datetime.date | None = None,
        strict: bool = False,
        options: ReadOptions | None = None,
    ) -> "Delivery":
        """Create a delivery by loading the profile's delimited files concurrently into ``scratch``."""
        _require_folder(scratch.spark, folder)
        files = load_folder(scratch, folder, profile.file_roles, options)
        for name, file in files.items():
            if file.status in (MISSING, UNREADABLE):
                _report_unusable_source(name, file.status, strict)
        delivery = cls(
            scratch.spark, profile, lambda name: files[name].extract, as_of=as_of
        )
        delivery.files = files
        return delivery

    @classmethod
    def from_frames(
        cls,
        spark: SparkSession,
        tables: Mapping[str, DataFrame],
        profile: Profile | None = None,
        *,
        as_of: datetime.date | None = None,
        strict: bool = False,
    ) -> "Delivery":
        """Create a delivery from DataFrames keyed by source role, each with string columns and a ``row_no``."""

        def load_table(role: str) -> DataFrame | None:
            return empty_as_null(tables[role]) if role in tables else None

        return cls._from_roles(spark, load_table, profile, as_of, strict)

    @classmethod
    def from_tables(
        cls,
        spark: SparkSession,
        folder: str,
        profile: Profile | None = None,
        *,
        as_of: datetime.date | None = None,
        strict: bool = False,
    ) -> "Delivery":
        """Create a delivery from the Parquet tables at ``<folder>/<role>.parquet``."""
        _require_folder(spark, folder)

        def load_table(role: str) -> DataFrame | None:
            return (
                read_table(spark, folder, role)
                if folders.exists(spark, f"{folder}/{role}.parquet")
                else None
            )

        return cls._from_roles(spark, load_table, profile, as_of, strict)

    @classmethod
    def _from_roles(
        cls,
        spark: SparkSession,
        load_table: Callable[[str], DataFrame | None],
        profile: Profile | None,
        as_of: datetime.date | None,
        strict: bool,
    ) -> "Delivery":
        profile = profile or load_profile("standard")

        def open_file(file: str) -> Extract:
            role = profile.file_roles[file]
            table = load_table(role)
            if table is None:
                _report_unusable_source(role, MISSING, strict)
                return Extract.absent(spark)
            return Extract.of(table)

        return cls(spark, profile, open_file, as_of=as_of)

    def conform(
        self, role: str, build_columns: Callable[[Extract, Profile], Columns]
    ) -> DataFrame:
        """Project the Classes and Enrollments source for ``role`` to ``row_no`` and the given columns."""
        extract = self._source(self.profile.class_sources.get(role))
        return project(extract.rows, ["row_no"], build_columns(extract, self.profile))

    def with_class_source(self, role: str, table: DataFrame) -> "Delivery":
        """Return a copy with the extract for ``role`` replaced by ``table``, preserving the school year."""
        return self.with_extracts({self.profile.class_sources[role]: Extract.of(table)})

    def with_extracts(self, updates: Mapping[str, Extract]) -> "Delivery":
        """Return a copy with the extracts of the given files replaced, preserving the school year."""
        copy = Delivery(
            self.spark,
            self.profile,
            lambda file: updates.get(file) or self.extract(file),
            year=self.year,
        )
        copy.files = self.files
        return copy

    def school_year(self) -> DataFrame:
        """Return a single row with the school year, its source and its dates."""
        files = self.profile.year_sources.values() or [None]
        return find_school_year(
            (summarize_source(self._source(file), self.profile) for file in files),
            self._as_of,
        )

    @property
    def year(self) -> Column:
        """The school year, for use in IDs, names and dates."""
        if self._year is None:
            source_years = (
                self._facts(file).stated for file in self.profile.year_sources.values()
            )
            fallback_year = self._as_of.year - (
                self._as_of.month < SCHOOL_YEAR_START_MONTH
            )
            self._year = lit(
                next((year for year in source_years if year is not None), fallback_year)
            )
        return self._year

    @property
    def schedule_facts(self) -> Row:
        """The schedule's ``has_rows`` and ``has_subject_rows`` flags, computed in the same scan as the year."""
        return self._facts(self.profile.class_sources.get(SCHEDULE))

    def exportable(self, entities: Sequence[str] = ENTITIES) -> Iterator[str]:
        """Validate the sources of all ``entities``, then yield those whose first source is non-empty."""
        self._check_headers(
            dict.fromkeys(
                file for entity in entities for file in self._files_behind(entity)
            )
        )
        schedule_file = self.profile.class_sources.get(SCHEDULE)
        for entity in entities:
            for file in self.profile.entity(entity).files[:1]:
                if (
                    self.schedule_facts.has_rows
                    if file == schedule_file
                    else not self.extract(file).is_empty
                ):
                    yield entity

    def _source(self, file: str | None) -> Extract:
        return self.extract(file) if file else Extract.absent(self.spark)

    def _files_behind(self, entity: str) -> list[str]:
        if entity not in (CLASSES, ENROLLMENTS):
            return self.profile.entity(entity).files
        return [
            file
            for role, file in self.profile.class_sources.items()
            if entity == CLASSES or role != STAFF_INFO
        ]

    def _check_headers(self, files: Iterable[str]) -> None:
        """Open the files and raise :class:`SourceError` if a non-empty file is missing a required header."""
        extracts = {file: self.extract(file) for file in files}
        errors = [
            f"{file} lacks {headers[0]!r}"
            for file, extract in extracts.items()
            for headers in self.profile.required_headers(file)
            if all(map(extract.lacks, headers)) and not extract.is_empty
        ]
        if errors:
            raise SourceError("; ".join(errors))


def _require_folder(spark: SparkSession, folder: str) -> None:
    if not folders.is_folder(spark, folder):
        raise SourceError(f"The input folder {folder} does not exist")


def _report_unusable_source(source: str, status: str, strict: bool) -> None:
    if strict:
        raise SourceError(f"The source {source} is {status}")
    log.warning("The source %s is %s and counts as empty", source, status)
