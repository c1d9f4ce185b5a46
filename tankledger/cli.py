"""Run a query or job from `tankledger.plans` on the command line. Function parameters become CLI options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from tankledger.plans import (
    aggregates,
    clans,
    models,
    players,
    quality,
    refresh,
    reports,
    responses,
    snapshots,
    streams,
    tanks,
    upkeep,
    versions,
)
from tankledger.session import cluster_session, local_session
from tankledger.sources.exports import FORMATS, export_dataset
from tankledger.sources.tables import pinned

_JOBS = [refresh, upkeep, versions, streams]
SUBJECTS = [
    *_JOBS,
    responses,
    aggregates,
    snapshots,
    reports,
    quality,
    tanks,
    players,
    clans,
    models,
]


def commands(
    subjects: Sequence[ModuleType] = SUBJECTS,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: function
        for module in subjects
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _add_cli_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    arg_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
    if arg_type is bool:
        parser.add_argument(flag, action="store_true")
        return
    parser.add_argument(
        flag,
        type=date.fromisoformat if arg_type is date else arg_type,
        nargs="+" if get_origin(parameter.annotation) is Sequence else None,
        choices=FORMATS if parameter.name == "file_format" else None,
        default=parameter.default,
        help="default: %(default)s",
    )


def build_parser(subjects: Sequence[ModuleType] = SUBJECTS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function in `commands`, using its docstring as the help text."""
    parser = argparse.ArgumentParser(
        prog="tankledger", description="Queries and jobs over a folder of tables."
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for name, function in commands(subjects).items():
        description = inspect.getdoc(function)
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.set_defaults(function=function)
        command.add_argument(
            "data_dir", help="folder that holds the tables as <name>.parquet"
        )
        for parameter in list(inspect.signature(function).parameters.values())[2:]:
            _add_cli_argument(command, parameter)
        command.add_argument(
            "--local",
            type=int,
            metavar="CORES",
            help="run on this machine, not as spark-submit says",
        )
        command.add_argument(
            "--save",
            metavar="PATH",
            help="write the result to this new path as Parquet",
        )
        command.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print (default: %(default)s)",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, subjects: Sequence[ModuleType] = SUBJECTS
) -> None:
    """Run one command, logging its progress, and save or print its result."""
    args = vars(build_parser(subjects).parse_args(argv))
    function, cores, output_path, rows_to_show = (
        args.pop(name) for name in ("function", "local", "save", "show")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tankledger").setLevel(logging.INFO)
    spark = local_session(cores) if cores else cluster_session()
    if inspect.getmodule(function) not in _JOBS and not args.get("out_dir"):
        args["data_dir"] = pinned(spark, args["data_dir"])
    result = function(spark, **args)
    if output_path:
        result = export_dataset(result, output_path)
    if rows_to_show:
        result.show(rows_to_show, truncate=40)
