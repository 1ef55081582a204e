"""Command-line interface: ``python -m auscult <job> --data-dir ... --out-dir ...``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from auscult.plans import (
    evaluation,
    explore,
    features,
    holdout,
    ingest,
    insight,
    monitoring,
    profile,
    quality,
    relations,
    scoring,
    selection,
    sheets,
    training,
    upkeep,
)
from auscult.runtime import build_session
from auscult.streaming import jobs as streams

# Listed in pipeline order, which is also the order of the jobs in the help output.
_MODULES = (
    ingest,
    sheets,
    upkeep,
    quality,
    explore,
    profile,
    relations,
    features,
    holdout,
    training,
    selection,
    insight,
    scoring,
    monitoring,
    evaluation,
    streams,
)

Jobs = Mapping[str, Callable[..., DataFrame]]

JOBS: Jobs = {job.__name__: job for module in _MODULES for job in module.JOBS}


def _instant(text: str) -> datetime:
    """Parse an ISO date or timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _common_options() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--save", metavar="PATH", help="write the result to this new Parquet folder"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )
    return parser


def _whole_numbers(text: str) -> list[int]:
    return [int(number) for number in text.split(",")]


_OPTION_TYPES = {
    int: int,
    float: float,
    datetime | None: _instant,
    Sequence[int]: _whole_numbers,
}


def _job_parameters(function: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for parameter in inspect.signature(function).parameters.values()
        if parameter.name != "spark"
    ]


def _build_parser(jobs: Jobs, program: str) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter or dataclass field."""
    parser = argparse.ArgumentParser(prog=program)
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=summary, description=description, parents=[_common_options()]
        )
        for parameter in _job_parameters(job):
            for option in (
                _job_parameters(parameter.annotation)
                if is_dataclass(parameter.annotation)
                else [parameter]
            ):
                subparser.add_argument(
                    f"--{option.name.replace('_', '-')}",
                    type=_OPTION_TYPES.get(option.annotation, str),
                    required=option.default is option.empty,
                    default=argparse.SUPPRESS,
                    help=(
                        None
                        if option.default in (None, option.empty)
                        else f"default: {option.default}"
                    ),
                )
    return parser


def _build_job_arguments(job: Callable, options: dict) -> dict:
    """Convert parsed options to job arguments, rebuilding dataclass parameters from their fields."""
    for parameter in _job_parameters(job):
        if is_dataclass(parameter.annotation):
            fields = [
                field.name
                for field in _job_parameters(parameter.annotation)
                if field.name in options
            ]
            options[parameter.name] = parameter.annotation(
                **{name: options.pop(name) for name in fields}
            )
    return options


def main(
    argv: Sequence[str] | None = None, jobs: Jobs = JOBS, program: str = "auscult"
) -> None:
    options = vars(_build_parser(jobs, program).parse_args(argv))
    job_name, settings, save_path, show_rows = (
        options.pop(name) for name in ("job", "conf", "save", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("auscult").setLevel(logging.INFO)

    spark = build_session(settings=dict(settings or ()))
    result = jobs[job_name](spark, **_build_job_arguments(jobs[job_name], options))
    if save_path:
        result.write.parquet(save_path)
        result = spark.read.parquet(save_path)
    result.show(show_rows, truncate=False)
