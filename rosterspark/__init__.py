"""Build school rosters from student information system extracts with PySpark."""

from rosterspark.changes.refresh import run_refresh
from rosterspark.plans.delivery import Delivery, SourceError
from rosterspark.plans.export import ExportReport, run_export, write_roster
from rosterspark.plans.roster import Roster
from rosterspark.plans.table_folder import TableFolder
from rosterspark.profiles import Profile, ProfileError, load_profile
from rosterspark.session import build_session
from rosterspark.sources.files import ReadOptions

__all__ = [
    "Delivery",
    "ExportReport",
    "Profile",
    "ProfileError",
    "ReadOptions",
    "Roster",
    "SourceError",
    "TableFolder",
    "build_session",
    "load_profile",
    "run_export",
    "run_refresh",
    "write_roster",
]
