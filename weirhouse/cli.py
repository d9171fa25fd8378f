"""Command-line interface: ``python -m weirhouse COMMAND --flag value ...``.

Every ``run_*`` and ``report_*`` entry point under :mod:`weirhouse.plans` is a
command, as is every query over a ``data_dir``. Function parameters map to flags.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from weirhouse import plans
from weirhouse.session import build_session
from weirhouse.sources.jdbc import Database
from weirhouse.streaming.runner import Pace

Command = Callable[..., DataFrame]


def _database(path: str) -> Database:
    """Load connection settings from a JSON file, to keep passwords off the command line."""
    return Database(**json.loads(Path(path).read_text()))


def _offsets(text: str) -> dict[int, int]:
    pairs = (pair.split(":") for pair in text.split(","))
    return {int(shard): int(offset) for shard, offset in pairs}


_FLAG_OF_TYPE = {
    "str": {},
    "int": {"type": int},
    "bool": {"action": argparse.BooleanOptionalAction},
    "date": {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "Sequence[str]": {"nargs": "*"},
    "Mapping[int, int]": {"type": _offsets, "metavar": "SHARD:OFFSET,..."},
    "Database": {"type": _database, "metavar": "JSON_FILE"},
}

_HELP = {
    "data_dir": "folder that holds the input tables as NAME.parquet",
    "logs": "the click log feed",
    "changes": "the database change feed",
    "routes": "the feed of changes to the dimension routing rules",
    "readings": "the feed of sensor readings",
    "dictionary": "the table of codes or keywords; read anew for every micro-batch",
    "output": "this job's own folder, for its tables and its checkpoint",
    "warehouse": "the output folder of the job that stores the summary",
    "topic": "kafka://HOST:PORT/NAME, or a folder",
    "window": "window length in seconds",
    "day": "yyyyMMdd, or 0 for today; all days if left out",
    "interval": "keep running, with a micro-batch this often, such as '30 seconds'",
    "max_files": "input files per micro-batch",
    "max_bytes": "input bytes per micro-batch",
    "max_records": "Kafka records per micro-batch",
    "accept_stragglers": "take a record that lands after later ones as arriving now; do not stop",
    "read_only": "take in nothing, and show the stored result",
}


def discover_commands() -> dict[str, Command]:
    """Return all entry points and queries in :mod:`weirhouse.plans`, keyed by command name."""
    commands = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and _is_command(function):
                commands[name.replace("_", "-")] = function
    return commands


def _is_command(function: Command) -> bool:
    if function.__name__.startswith(("_", "load_")):
        return False
    is_query = list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    return is_query or function.__name__.startswith(("run_", "report_"))


def _add_flags(parser: argparse.ArgumentParser, function: Callable) -> None:
    for name, parameter in inspect.signature(function).parameters.items():
        if name == "pace":
            _add_flags(parser, Pace)
        elif name != "spark":
            is_required = parameter.default is parameter.empty
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                help=_HELP.get(name),
                required=is_required,
                default=None if is_required else parameter.default,
                **_FLAG_OF_TYPE[parameter.annotation.removesuffix(" | None")],
            )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand for each entry in :func:`discover_commands`."""
    parser = argparse.ArgumentParser("weirhouse")
    parser.add_argument(
        "--show", type=int, default=20, help="result rows to print, 0 for none"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in sorted(discover_commands().items()):
        description = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=description.split("\n")[0], description=description
        )
        subparser.set_defaults(command=function)
        _add_flags(subparser, function)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    args = vars(build_parser().parse_args(argv))
    command = args.pop("command")
    num_rows = args.pop("show")
    if "pace" in inspect.signature(command).parameters:
        args["pace"] = Pace(
            **{field.name: args.pop(field.name) for field in fields(Pace)}
        )
    result_df = command(build_session(command.__name__), **args)
    if num_rows:
        result_df.show(num_rows)
