"""``python -m rotorwatch.jobs``: CLI for loading, updating, compacting and downsampling tables."""

import argparse
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from rotorwatch.jobs import compaction, retention, upkeep
from rotorwatch.operators.scoring import DEFAULT_THRESHOLD
from rotorwatch.session import create_spark_session
from rotorwatch.sources.dataset import read_corrections, read_feed
from rotorwatch.sources.store import TableStore
from rotorwatch.validation import require_positive


def _load(store: TableStore, given: argparse.Namespace) -> None:
    """Replace all tables by those of the feed, keeping what later merges need."""
    upkeep.load(store, read_feed(store.spark, given.feed), given.threshold)


def _merge(store: TableStore, given: argparse.Namespace) -> None:
    """Merge a delivery into the readings, summaries and scores of its dates."""
    upkeep.merge(store, read_feed(store.spark, given.feed), given.threshold)


def _backfill(store: TableStore, given: argparse.Namespace) -> None:
    """Recompute the readings, summaries and scores of a range of dates from the feed."""
    feed = read_feed(store.spark, given.feed)
    upkeep.backfill(store, feed, given.first, given.last, given.threshold)


def _apply_corrections(store: TableStore, given: argparse.Namespace) -> None:
    """Carry a delivery of corrections through to the readings, summaries and scores."""
    upkeep.correct(
        store, read_corrections(store.spark, given.corrections), given.threshold
    )


def _compact(store: TableStore, given: argparse.Namespace) -> None:
    """Rewrite a table's small files, or the batches that a stream appended, into large files."""
    table = store.describe(given.table)
    if store.batches(table):
        store.fold(table)
    else:
        compaction.compact(store, table)


def _downsample(store: TableStore, given: argparse.Namespace) -> None:
    """Replace the cleaned readings before a date by hourly summaries."""
    retention.downsample_before(store, given.keep_from)
    if given.seal:
        retention.seal_before(store, given.keep_from)


def positive_number(text: str) -> float:
    """Parse a command-line argument as a float greater than zero."""
    require_positive("the argument", number := float(text))
    return number


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse and validate the arguments, exiting on invalid input before Spark starts."""
    parser = argparse.ArgumentParser(
        prog="rotorwatch-upkeep",
        description="Change stored tables in place. After a stop, run the same command again.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_job(
        name: str, job: Callable[[TableStore, argparse.Namespace], None]
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--tables", required=True, metavar="FOLDER", help="what is changed"
        )
        return subparser.add_argument

    add_option = add_job("load", _load)
    add_option(
        "--feed",
        required=True,
        metavar="PATH",
        help="all delivered readings, as Parquet",
    )
    add_option("--threshold", type=positive_number, default=DEFAULT_THRESHOLD)

    add_option = add_job("merge", _merge)
    add_option(
        "--feed",
        required=True,
        metavar="PATH",
        help="newly delivered readings, as Parquet",
    )
    add_option("--threshold", type=positive_number, default=DEFAULT_THRESHOLD)

    add_option = add_job("backfill", _backfill)
    add_option(
        "--feed",
        required=True,
        metavar="PATH",
        help="all delivered readings, as Parquet",
    )
    add_option("--first", required=True, type=date.fromisoformat, metavar="DATE")
    add_option("--last", required=True, type=date.fromisoformat, metavar="DATE")
    add_option("--threshold", type=positive_number, default=DEFAULT_THRESHOLD)

    add_option = add_job("correct", _apply_corrections)
    add_option(
        "--corrections",
        required=True,
        metavar="PATH",
        help="the corrections, as Parquet",
    )
    add_option("--threshold", type=positive_number, default=DEFAULT_THRESHOLD)

    add_option = add_job("compact", _compact)
    add_option(
        "--table", required=True, metavar="NAME", help="such as cleaned_measurements"
    )

    add_option = add_job("thin", _downsample)
    add_option("--keep-from", required=True, type=date.fromisoformat, metavar="DATE")
    add_option(
        "--seal",
        action="store_true",
        help="also give up what merges into those dates need",
    )
    return parser.parse_args(argv)


def run(spark: SparkSession, given: argparse.Namespace) -> None:
    """Run the job selected by the parsed arguments."""
    given.job(TableStore(spark, given.tables), given)


def main(argv: Sequence[str] | None = None) -> None:
    """Entry point of the ``rotorwatch-upkeep`` command."""
    args = parse_arguments(argv)
    with create_spark_session() as spark:
        run(spark, args)


if __name__ == "__main__":
    main()
