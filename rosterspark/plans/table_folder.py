"""Job input configuration: a folder of Parquet tables, a profile and an as-of date."""

import datetime
from dataclasses import dataclass

from pyspark.sql import SparkSession

from rosterspark.plans.roster import Roster
from rosterspark.profiles import Profile, load_profile

# Jobs given a plain path use this as-of date, so the same tables always produce the same result.
PINNED_DATE = datetime.date(2027, 8, 1)


@dataclass(frozen=True)
class TableFolder:
    """A job's input folder. ``profile`` defaults to the job's own (usually standard) and ``as_of`` to today."""

    path: str
    profile: Profile | None = None
    as_of: datetime.date | None = None

    def __str__(self) -> str:
        return self.path


Folder = TableFolder | str


def resolve_profile(folder: Folder, default_profile: Profile | None = None) -> Profile:
    """Return the folder's profile, falling back to ``default_profile`` and then to the standard profile."""
    return (
        _as_table_folder(folder).profile or default_profile or load_profile("standard")
    )


def resolve_as_of_date(folder: Folder) -> datetime.date | None:
    """Return the folder's as-of date, or None to use today's date."""
    return _as_table_folder(folder).as_of


def load_roster(
    spark: SparkSession, folder: Folder, default_profile: Profile | None = None
) -> Roster:
    """Load a roster from the folder's extracts."""
    return Roster.from_tables(
        spark,
        str(folder),
        resolve_profile(folder, default_profile),
        resolve_as_of_date(folder),
    )


def _as_table_folder(folder: Folder) -> TableFolder:
    return (
        folder
        if isinstance(folder, TableFolder)
        else TableFolder(str(folder), as_of=PINNED_DATE)
    )
