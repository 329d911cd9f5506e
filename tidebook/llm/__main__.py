"""Run a ready-made corpus query over a data folder and save its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tidebook.llm.queries import ALL_QUERIES
from tidebook.session import build_session
from tidebook.workspace import release_scratch


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="tidebook.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in ALL_QUERIES:
        summary = query.__doc__.partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(query.__name__, help=summary)
        subparser.add_argument(
            "--tables", required=True, help="folder with the corpus tables"
        )
        subparser.add_argument(
            "--output", required=True, help="where to write the result"
        )
        subparser.set_defaults(query=query)
    return parser.parse_args(argv)


def main() -> None:
    args = parse_arguments()
    spark = build_session()
    try:
        args.query(spark, args.tables).write.parquet(args.output)
    finally:
        release_scratch(spark)


if __name__ == "__main__":
    main()
