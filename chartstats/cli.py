"""Command-line interface with one subcommand per job and job parameters exposed as options."""

import argparse
import inspect
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from chartstats.catalog import FILE_JOBS, REPORTING_JOBS, TABLE_JOBS, Job
from chartstats.errors import RejectedInput
from chartstats.session import start_session

_ROWS_SHOWN = 20


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job specified in ``argv`` and return the exit code."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    result_dir = options.pop("save_result")
    n_rows = options.pop("show")
    should_print_report = n_rows is None and job in REPORTING_JOBS
    if n_rows is None:
        # show() recomputes the result, so skip it by default when the output is saved.
        n_rows = 0 if result_dir or options.get("output_dir") else _ROWS_SHOWN
    spark = start_session()
    try:
        result_df = job(spark, **options)
    except (RejectedInput, FileNotFoundError, AnalysisException) as error:
        print(f"chartstats: {error}", file=sys.stderr)
        return 1
    if result_dir:
        result_df.write.parquet(result_dir)
    if should_print_report:
        for row in result_df.select("line").toLocalIterator():
            print(row.line)
    elif n_rows:
        result_df.show(n_rows, truncate=False)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    jobs_by_topic = {"Jobs on text files": FILE_JOBS, **TABLE_JOBS}
    job_listing = "\n\n".join(
        f"{topic}:\n"
        + "\n".join(f"  {job.__name__:30}{_get_job_summary(job)}" for job in jobs)
        for topic, jobs in jobs_by_topic.items()
    )
    parser = argparse.ArgumentParser(
        prog="chartstats",
        description="Clean, merge, shard and profile music-chart exports.",
        epilog=job_listing,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparsers = parser.add_subparsers(
        required=True, metavar="JOB", help="one of the jobs below"
    )
    for jobs in jobs_by_topic.values():
        for job in jobs:
            subparser = subparsers.add_parser(
                job.__name__,
                description=inspect.getdoc(job),
                formatter_class=argparse.RawDescriptionHelpFormatter,
            )
            _add_options(subparser, job)
    return parser


def _get_job_summary(job: Job) -> str:
    return inspect.getdoc(job).splitlines()[0].replace("``", "")


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.set_defaults(job=job)
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        flag = f"--{name.replace('_', '-')}"
        default = parameter.default
        if name == "paths":
            parser.add_argument(
                name, nargs="+", help="files, folders or patterns, in order"
            )
        elif default is parameter.empty:
            parser.add_argument(flag, required=True)
        elif default is None:
            parser.add_argument(flag)
        elif default is False:
            parser.add_argument(flag, action="store_true")
        else:
            parser.add_argument(
                flag, type=type(default), default=default, help=f"({default})"
            )
    parser.add_argument(
        "--save-result", metavar="DIR", help="a new folder for the result's rows"
    )
    parser.add_argument(
        "--show",
        type=int,
        metavar="N",
        help=f"rows to print ({_ROWS_SHOWN} if nothing is stored)",
    )
