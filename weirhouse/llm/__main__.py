"""Command-line interface: ``python -m weirhouse.llm QUERY --data-dir CORPUS --output FOLDER``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from weirhouse.llm import queries
from weirhouse.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one corpus query and write its result to a new Parquet directory."""
    parser = argparse.ArgumentParser("weirhouse.llm")
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if list(inspect.signature(query).parameters) == ["spark", "data_dir"]:
            subparser = subparsers.add_parser(
                name.replace("_", "-"), help=query.__doc__.split("\n")[0]
            )
            subparser.add_argument(
                "--data-dir", required=True, help="folder of NAME.parquet tables"
            )
            subparser.add_argument(
                "--output", required=True, help="a folder that does not exist yet"
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = build_session(args.query.__name__)
    args.query(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
