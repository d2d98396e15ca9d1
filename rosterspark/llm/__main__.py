"""Run one corpus operator over a folder of Parquet tables."""

import argparse
import inspect
from collections.abc import Sequence

from rosterspark.cli import get_module_jobs, run_job
from rosterspark.llm import queries
from rosterspark.llm.pseudonyms import require_key
from rosterspark.session import build_session


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    jobs = get_module_jobs(queries)
    jobs_help = "\n".join(
        f"{name:27}{inspect.getdoc(job)}" for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        "rosterspark.llm",
        description=__doc__,
        epilog=jobs_help,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of those listed below"
    )
    parser.add_argument("--tables", required=True, help="the folder with the tables")
    parser.add_argument(
        "--output",
        help="a folder for the result and the job's files; else the first rows are shown",
    )
    options = parser.parse_args(arguments)
    if jobs[options.job] is queries.pseudonymized_documents:
        require_key(build_session())
    run_job(jobs[options.job], options.tables, options.output)


if __name__ == "__main__":
    main()
