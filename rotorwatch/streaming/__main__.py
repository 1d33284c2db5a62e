"""``python -m rotorwatch.streaming``: run a streaming job over the files in a landing directory."""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from rotorwatch.session import create_spark_session
from rotorwatch.sources.arrivals import DELIVERIES_PER_BATCH
from rotorwatch.sources.dataset import (
    TICKET_SCHEMA,
    delivered_rows,
    loose_rows,
    read_feed,
)
from rotorwatch.sources.exports import delivered_exports, loose_exports
from rotorwatch.sources.files import join_path
from rotorwatch.sources.store import TableStore
from rotorwatch.streaming import (
    alerts,
    board,
    cleaning,
    counters,
    faults,
    ingest,
    sessions,
    summaries,
    unique,
)

JOBS = {
    "ingest": ingest,
    "unique": unique,
    "cleaning": cleaning,
    "summaries": summaries,
    "alerts": alerts,
    "sessions": sessions,
    "board": board,
    "counters": counters,
    "faults": faults,
}


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse and validate the arguments, exiting before Spark starts if they are invalid."""
    parser = argparse.ArgumentParser(
        prog="rotorwatch-stream",
        description="Start or resume a streaming job. All but ingest read the feed as Parquet.",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        add_option = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0]
        ).add_argument
        add_option(
            "--landing", required=True, metavar="FOLDER", help="where deliveries appear"
        )
        add_option(
            "--tables",
            required=True,
            metavar="FOLDER",
            help=f"gets the subfolder {name}",
        )
        add_option(
            "--every",
            metavar="INTERVAL",
            help="such as '5 minutes'; else catch up and end",
        )
        add_option(
            "--deliveries-per-batch",
            type=int,
            default=DELIVERIES_PER_BATCH,
            metavar="N",
            help="the most that one batch takes (default %(default)s)",
        )
        add_option(
            "--loose-files",
            action="store_true",
            help="follow files instead of manifests",
        )
        if job is cleaning:
            add_option(
                "--history",
                required=True,
                metavar="PATH",
                help="readings for the medians",
            )
        if job is faults:
            add_option(
                "--tickets",
                required=True,
                metavar="FOLDER",
                help="where new tickets appear",
            )
    args = parser.parse_args(argv)
    if args.deliveries_per_batch < 1:
        parser.error("--deliveries-per-batch must be above zero")
    return args


def start(spark: SparkSession, given: argparse.Namespace) -> StreamingQuery:
    """Start the job selected by the parsed arguments, with its own table store."""
    job = JOBS[given.job]
    store = TableStore(spark, join_path(given.tables, given.job))
    if given.loose_files:
        read_stream = loose_exports if job is ingest else loose_rows
    else:
        read_deliveries = delivered_exports if job is ingest else delivered_rows
        read_stream = partial(read_deliveries, per_batch=given.deliveries_per_batch)

    feed = read_stream(spark, given.landing)
    if job is faults:
        return faults.start(
            feed, read_stream(spark, given.tickets, TICKET_SCHEMA), store, given.every
        )
    if job is cleaning:
        cleaning.bootstrap_from_history(read_feed(spark, given.history), store)
    return job.start(feed, store, given.every)


def main(argv: Sequence[str] | None = None) -> None:
    """Entry point of the ``rotorwatch-stream`` command."""
    args = parse_arguments(argv)
    with create_spark_session() as spark:
        start(spark, args).awaitTermination()


if __name__ == "__main__":
    main()
