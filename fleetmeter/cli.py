"""Command-line interface: ``fleetmeter list`` or ``fleetmeter JOB DATA_DIR [options]``.

A job's keyword arguments with simple types are exposed as options. Models, policies and rules can
only be passed through the Python API.
"""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date
from decimal import Decimal
from types import UnionType
from typing import get_args, get_origin

from fleetmeter.jobs import SUBJECTS, Job, Subjects, get_all_jobs, discover_jobs
from fleetmeter.session import build_session

_CONVERTERS = {
    str: str,
    int: int,
    float: float,
    Decimal: Decimal,
    date: date.fromisoformat,
}


def main(argv: Sequence[str] | None = None, subjects: Subjects = SUBJECTS) -> None:
    """Run a job and print or write its result, or list the available jobs."""
    options = vars(_build_parser(subjects).parse_args(argv))
    command = options.pop("command")
    if command == "list":
        print(format_job_list(subjects))
        return

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("fleetmeter").setLevel(logging.INFO)
    output_path = options.pop("output")
    num_rows = options.pop("show")
    result = get_all_jobs(subjects)[command](build_session(), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(num_rows, truncate=60)


def format_job_list(subjects: Subjects) -> str:
    """Format each job's name and summary, grouped by subject."""
    lines = []
    for subject, modules in subjects.items():
        lines.append(subject)
        lines += [
            f"  {name:30}{_get_job_summary(job)}"
            for name, job in discover_jobs(modules).items()
        ]
    return "\n".join(lines)


def _build_parser(subjects: Subjects) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fleetmeter")
    subparsers = parser.add_subparsers(
        dest="command",
        required=True,
        metavar="JOB",
        help="a job's name, or 'list' to see them all",
    )
    subparsers.add_parser("list")
    for name, job in get_all_jobs(subjects).items():
        job_parser = subparsers.add_parser(name, description=inspect.getdoc(job))
        job_parser.add_argument("data_dir", help="the folder of the raw tables")
        job_parser.add_argument(
            "--output", help="write the result as Parquet to this new folder"
        )
        job_parser.add_argument(
            "--show", type=int, default=20, help="rows to print otherwise"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(job_parser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    arg_type, nargs = parameter.annotation, None
    if isinstance(arg_type, UnionType):
        arg_type = get_args(arg_type)[0]
    if get_origin(arg_type) is Sequence:
        arg_type, nargs = get_args(arg_type)[0], "+"
    if arg_type in _CONVERTERS:
        parser.add_argument(
            "--" + parameter.name.replace("_", "-"),
            type=_CONVERTERS[arg_type],
            nargs=nargs,
            default=parameter.default,
            help="default: %(default)s",
        )


def _get_job_summary(job: Job) -> str:
    return inspect.getdoc(job).partition("\n")[0].replace("``", "")
