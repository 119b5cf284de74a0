"""Command-line interface: ``python -m plantledger JOB --source FOLDER [options]``.

Each job's options are derived from its function signature. Any error exits with a non-zero status.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date
from decimal import Decimal, InvalidOperation
from typing import get_args, get_type_hints

from plantledger.jobs import Job, discover_jobs
from plantledger.session import get_or_create_session
from plantledger.sources.database import Database


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and save or show its result."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("output")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("plantledger").setLevel(logging.INFO)
    result_df = job(get_or_create_session(f"plantledger {job.__name__}"), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(num_rows, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="plantledger", description="Run a plantledger job."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        _add_job_arguments(subparser, job)
        subparser.add_argument(
            "--output", help="a new folder for the result, in place of showing it"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to show (default: 20)"
        )
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    converters = {
        Decimal: _decimal,
        date: date.fromisoformat,
        Database: Database.from_file,
    }
    type_hints = get_type_hints(job)
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        flag = f"--{name.replace('_', '-')}"
        arg_type = (get_args(type_hints[name]) or [type_hints[name]])[0]
        if arg_type is bool:
            parser.add_argument(flag, action="store_true")
        elif parameter.default is parameter.empty or name == "target":
            parser.add_argument(
                flag, type=converters.get(arg_type, arg_type), required=True
            )
        else:
            help_text = None if parameter.default is None else "default: %(default)s"
            parser.add_argument(
                flag,
                type=converters.get(arg_type, arg_type),
                default=parameter.default,
                help=help_text,
            )


def _decimal(text: str) -> Decimal:
    try:
        return Decimal(text)
    except InvalidOperation:
        raise argparse.ArgumentTypeError(f"not a decimal number: {text!r}") from None
