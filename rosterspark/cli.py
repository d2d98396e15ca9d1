"""The command line: check, export or refresh a district's files, export a table of uploads, or run any other job."""

import argparse
import datetime
import importlib
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from rosterspark.changes.refresh import run_refresh
from rosterspark.plans.delivery import SourceError
from rosterspark.plans.export import ExportReport, check_folder, run_export
from rosterspark.plans.table_folder import Folder, TableFolder
from rosterspark.profiles import ProfileError, built_in_profiles, load_profile
from rosterspark.scratch import Scratch
from rosterspark.session import build_session
from rosterspark.sources.files import ENCODINGS, ReadOptions
from rosterspark.uploads.export import export_uploads

_QUERY_PACKAGES = (
    "plans",
    "uploads",
    "changes",
    "quality",
    "reports",
    "matching",
    "models",
)
_MAX_DISPLAY_CHARS = 120

Query = Callable[..., DataFrame]


def main(arguments: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status: 0 on success, 1 on a profile or source error."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        options.command(options)
    except (ProfileError, SourceError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def discover_table_queries() -> dict[str, Query]:
    """Return the jobs that run on a folder of Parquet tables, keyed by name."""
    modules = [
        importlib.import_module(f"{__package__}.{package}.queries")
        for package in _QUERY_PACKAGES
    ]
    return {
        name: job for module in modules for name, job in get_module_jobs(module).items()
    }


def get_module_jobs(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in an entry point module, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def run_job(job: Query, folder: Folder, output: str | None) -> None:
    """Run a job, writing its result as Parquet to ``<output>/result`` and any other files to ``<output>/files``.

    Without ``output``, show the first rows of the result instead.
    """
    should_pass_output = output and "output" in inspect.signature(job).parameters
    result = job(
        build_session(),
        folder,
        **({"output": f"{output}/files"} if should_pass_output else {}),
    )
    if output:
        result.write.parquet(f"{output}/result", mode="overwrite")
    else:
        result.show(truncate=_MAX_DISPLAY_CHARS)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rosterspark", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    input_parser = argparse.ArgumentParser(add_help=False)
    input_parser.add_argument(
        "--profile", default="standard", help="a built-in name or a .yaml file"
    )
    input_parser.add_argument(
        "--input", required=True, help="the folder with the extracts"
    )
    input_parser.add_argument(
        "--encoding", choices=ENCODINGS, help="instead of detecting it for each file"
    )
    input_parser.add_argument(
        "--null-text",
        action="append",
        default=[],
        help="a text that means null, such as NA",
    )

    check_parser = subparsers.add_parser(
        "check",
        parents=[input_parser],
        help="list the records that an export would drop",
    )
    check_parser.add_argument("--output", required=True, help="the folder for the list")
    check_parser.set_defaults(command=_check)

    output_parser = argparse.ArgumentParser(add_help=False, parents=[input_parser])
    output_parser.add_argument(
        "--output", required=True, help="the folder for the outputs"
    )
    output_parser.add_argument(
        "--single-files",
        metavar="FOLDER",
        help="also write <Entity>.csv files to this folder",
    )
    output_parser.add_argument(
        "--as-of",
        type=datetime.date.fromisoformat,
        help="the date to use if no year is stated",
    )
    output_parser.add_argument(
        "--strict", action="store_true", help="fail on a missing or unreadable source"
    )

    export_parser = subparsers.add_parser(
        "export",
        parents=[output_parser],
        help="turn delimited extracts into the five outputs",
    )
    export_parser.set_defaults(command=_export)

    refresh_parser = subparsers.add_parser(
        "refresh",
        parents=[output_parser],
        help="export the extracts with later changes applied",
    )
    refresh_parser.add_argument(
        "--changes",
        required=True,
        help="the Parquet table of the schedule's adds and drops",
    )
    refresh_parser.add_argument(
        "--updates", required=True, help="the Parquet table of demographic edits"
    )
    refresh_parser.set_defaults(command=_refresh)

    uploads_parser = subparsers.add_parser(
        "export-uploads", help="export every upload in a table to a folder of its own"
    )
    uploads_parser.add_argument(
        "--uploads", required=True, help="the Parquet table of uploads"
    )
    uploads_parser.add_argument(
        "--files", required=True, help="the Parquet table of their files"
    )
    uploads_parser.add_argument(
        "--output", required=True, help="the folder for the outputs and the report"
    )
    uploads_parser.add_argument(
        "--profile",
        action="append",
        default=[],
        help="a .yaml profile to offer as well",
    )
    uploads_parser.set_defaults(command=_export_uploads)

    run_parser = subparsers.add_parser(
        "run", help="run a job over a folder of Parquet tables"
    )
    run_parser.add_argument(
        "job",
        choices=discover_table_queries(),
        metavar="JOB",
        help="see the command 'jobs'",
    )
    run_parser.add_argument(
        "--tables", required=True, help="the folder with the tables"
    )
    run_parser.add_argument(
        "--output",
        help="a folder for the result and the job's files; else the first rows are shown",
    )
    run_parser.add_argument(
        "--profile",
        help="a built-in name or a .yaml file, in place of the job's usual profile",
    )
    run_parser.add_argument(
        "--as-of",
        type=datetime.date.fromisoformat,
        help="the date to use if no year is stated",
    )
    run_parser.set_defaults(command=_run)

    subparsers.add_parser("jobs", help="list the jobs that 'run' accepts").set_defaults(
        command=_list_jobs
    )
    return parser


def _check(options: argparse.Namespace) -> None:
    profile = load_profile(options.profile)
    read_options = ReadOptions(options.encoding, tuple(options.null_text))
    with Scratch(build_session()) as scratch:
        records = check_folder(
            scratch, profile, options.input, options.output, read_options
        )
        for file, outcome, count in sorted(
            records.groupBy("file_name", "outcome").count().collect()
        ):
            print(f"{file}: {count} {outcome}")


def _export(options: argparse.Namespace) -> None:
    profile = load_profile(options.profile)
    _print_counts(
        run_export(
            build_session(),
            profile,
            options.input,
            options.output,
            **_build_export_settings(options),
        )
    )


def _refresh(options: argparse.Namespace) -> None:
    profile = load_profile(options.profile)
    spark = build_session()
    feeds = map(spark.read.parquet, (options.changes, options.updates))
    _print_counts(
        run_refresh(
            spark,
            profile,
            options.input,
            *feeds,
            options.output,
            **_build_export_settings(options),
        )
    )


def _build_export_settings(options: argparse.Namespace) -> dict[str, object]:
    read_options = ReadOptions(options.encoding, tuple(options.null_text))
    return {
        "as_of": options.as_of,
        "strict": options.strict,
        "options": read_options,
        "single_files": options.single_files,
    }


def _print_counts(report: ExportReport) -> None:
    for entity, count in report.row_counts.items():
        print(f"{entity}: {count or 'skipped'}")


def _export_uploads(options: argparse.Namespace) -> None:
    profiles = {
        profile.name: profile
        for profile in [*built_in_profiles(), *map(load_profile, options.profile)]
    }
    uploads, files = map(build_session().read.parquet, (options.uploads, options.files))
    export_uploads(uploads, files, options.output, list(profiles.values()))


def _run(options: argparse.Namespace) -> None:
    folder = TableFolder(
        options.tables, options.profile and load_profile(options.profile), options.as_of
    )
    run_job(discover_table_queries()[options.job], folder, options.output)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, query in discover_table_queries().items():
        print(f"{name:36}{inspect.getdoc(query).splitlines()[0]}")
