"""Run one corpus query over a folder of tables and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from tillflow.llm.queries import QUERIES
from tillflow.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected query."""
    queries = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        "tillflow.llm",
        description=__doc__,
        formatter_class=argparse.RawTextHelpFormatter,
    )
    query_help = "\n".join(
        f"{name}: {query.__doc__}" for name, query in queries.items()
    )
    parser.add_argument(
        "query", choices=list(queries), metavar="query", help=query_help
    )
    parser.add_argument(
        "--data", required=True, help="the folder that holds the tables"
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)
    queries[args.query](
        build_session(f"tillflow {args.query}"), args.data
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
