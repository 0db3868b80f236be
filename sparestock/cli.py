"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass
from datetime import date, datetime, timezone
from typing import get_args

from pyspark.sql import DataFrame

from sparestock import plans, streaming
from sparestock.plans.quality import DataTestFailure
from sparestock.session import build_session
from sparestock.sources.scratch import working_tables

log = logging.getLogger(__name__)

# Require explicit dates, or a scheduled run would always plan for the same default date.
REQUIRED_PARAMS = ("data_dir", "as_of", "month", "origin")


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public ``(spark, data_dir)`` functions in ``plans`` and ``streaming`` by name."""
    modules = [
        importlib.import_module(f"{package.__name__}.{module.name}")
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and [*inspect.signature(function).parameters][:2] == ["spark", "data_dir"]
    }


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> int:
    """Run one job and return the exit code: 0 on success, 1 if a data test fails."""
    options = vars(_build_parser(jobs or discover_jobs()).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session()
    try:
        with working_tables(spark):
            result = _call_with_options(options["job"], {**options, "spark": spark})
            if options["output"]:
                result.write.parquet(options["output"])
            else:
                result.show()
    except DataTestFailure as exc:
        log.error("a data test failed: %s", exc)
        return 1
    return 0


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("sparestock", description="Run one job on Spark.")
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _add_options(subparser, job)
        subparser.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        subparser.set_defaults(job=job)
    return parser


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    """Add one option per parameter, or per field for a dataclass such as ``Pace``."""
    for name, parameter in inspect.signature(function).parameters.items():
        arg_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
        flag = f"--{name.replace('_', '-')}"
        if is_dataclass(arg_type):
            _add_options(parser, arg_type)
        elif arg_type is bool:
            parser.add_argument(flag, action="store_true")
        elif arg_type is list:
            parser.add_argument(flag, nargs="+")
        elif name != "spark":
            convert = {
                date: date.fromisoformat,
                datetime: _instant,
                dict: json.loads,
            }.get(arg_type, arg_type)
            required = name in REQUIRED_PARAMS
            parser.add_argument(
                flag, type=convert, default=parameter.default, required=required
            )


def _instant(text: str) -> datetime:
    """Parse an ISO timestamp, defaulting to UTC if it has no time zone."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def _call_with_options(function: Callable, options: dict[str, object]):
    parameters = inspect.signature(function).parameters.values()
    arguments = [
        (
            _call_with_options(parameter.annotation, options)
            if is_dataclass(parameter.annotation)
            else options[parameter.name]
        )
        for parameter in parameters
    ]
    return function(*arguments)
