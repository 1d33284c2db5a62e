"""``python -m rotorwatch.plans``: list the named queries, or run one and write or show its result."""

import argparse
import inspect
from collections.abc import Sequence

from rotorwatch.plans.catalog import (
    QUERY_MODULES,
    get_named_queries,
    get_module_queries,
)
from rotorwatch.session import create_spark_session


def _get_docstring_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]


def describe_queries() -> str:
    """Return help text listing the queries by module, each with a one-line summary."""
    lines = []
    for module in QUERY_MODULES:
        lines += ["", _get_docstring_summary(module)]
        lines += [
            f"  {name}: {_get_docstring_summary(query)}"
            for name, query in get_module_queries(module).items()
        ]
    return "\n".join(lines)


def main(argv: Sequence[str] | None = None) -> None:
    """Entry point of the ``rotorwatch-query`` command."""
    queries = get_named_queries()
    parser = argparse.ArgumentParser(
        prog="rotorwatch-query",
        description="Run a named query over a fleet's tables.",
        epilog=describe_queries(),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    add_argument = parser.add_argument
    add_argument(
        "query", choices=queries, metavar="QUERY", help="one of the names below"
    )
    add_argument(
        "--tables", required=True, metavar="FOLDER", help="where the Parquet tables lie"
    )
    add_argument(
        "--output",
        metavar="FOLDER",
        help="new folder for the result; else its start is shown",
    )
    args = parser.parse_args(argv)

    with create_spark_session(
        "delta" if args.query == "delta_batch_job" else "parquet"
    ) as spark:
        result_df = queries[args.query](spark, args.tables)
        if args.output:
            result_df.write.parquet(args.output)
        else:
            result_df.show(truncate=False)


if __name__ == "__main__":
    main()
