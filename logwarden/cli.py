"""Command-line interface: ``python -m logwarden JOB --folder INPUTS [--output FOLDER] ...``.

Each job is exposed as a subcommand, with its keyword arguments as options.
"""

import argparse
import dataclasses
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from logwarden.plans import (
    alerting,
    baselining,
    capacity,
    dashboard,
    detection,
    enforcement,
    exploration,
    ingestion,
    investigation,
    nightly,
    publication,
    quality,
    trail,
)
from logwarden.session import build_session
from logwarden.sources.exports import write_csv
from logwarden.sources.inputs import Inputs
from logwarden.streaming import activity, live_feed, sequences, watermarked

_JOB_MODULES = (
    nightly,
    publication,
    ingestion,
    baselining,
    detection,
    quality,
    alerting,
    enforcement,
    trail,
    dashboard,
    exploration,
    investigation,
    capacity,
    live_feed,
    sequences,
    activity,
    watermarked,
)

_CONVERTERS = {
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def discover_jobs() -> dict[str, Callable]:
    """Return all jobs by name: public functions whose parameters start with ``spark, source``."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and either show the first rows of its result or save it as Parquet or CSV."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    job = discover_jobs()[args.job]
    kwargs = {
        p.name: _get_option_value(p.name, p.annotation, args)
        for p in _get_cli_parameters(job)
    }
    spark = SparkSession.getActiveSession() or build_session()
    try:
        result_df = job(spark, _get_option_value("source", Inputs, args), **kwargs)
    except (FileNotFoundError, ValueError) as error:
        parser.exit(1, f"{args.job}: {error}\n")

    if args.save_parquet:
        result_df.write.parquet(args.save_parquet)
    elif args.save_csv:
        write_csv(result_df, args.save_csv, mode="error")
    else:
        result_df.show(args.show, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="logwarden", description="Access-audit jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_option(subparser.add_argument_group("inputs"), "source", Inputs, None)
        for parameter in _get_cli_parameters(job):
            _add_option(
                subparser, parameter.name, parameter.annotation, parameter.default
            )
        output_group = subparser.add_mutually_exclusive_group()
        output_group.add_argument(
            "--show", type=int, default=20, help="rows of the result to print"
        )
        output_group.add_argument(
            "--save-parquet", metavar="NEW_FOLDER", help="save the whole result"
        )
        output_group.add_argument(
            "--save-csv", metavar="NEW_FOLDER", help="save the whole result"
        )
    return parser


def _get_cli_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return the job parameters to expose as CLI options.

    Keyword-only parameters are excluded because their values cannot be given on the command line.
    """
    _, _, *parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind != parameter.KEYWORD_ONLY
    ]


def _add_option(parser, name: str, option_type: type, default: object) -> None:
    """Add one option, or one for each field of a dataclass."""
    if dataclasses.is_dataclass(option_type):
        for field in dataclasses.fields(option_type):
            field_default = getattr(default, field.name, field.default)
            _add_option(parser, field.name, field.type, field_default)
        return
    parser.add_argument(
        "--" + name.replace("_", "-"),
        type=_CONVERTERS.get(option_type, str),
        nargs="*" if isinstance(default, tuple) else None,
        default=default,
        help=f"default: {default}" if default else None,
    )


def _get_option_value(name: str, option_type: type, args: argparse.Namespace) -> object:
    if dataclasses.is_dataclass(option_type):
        return option_type(
            *(
                _get_option_value(f.name, f.type, args)
                for f in dataclasses.fields(option_type)
            )
        )
    value = getattr(args, name)
    return tuple(value) if isinstance(value, list) else value
