"""``python -m rotorwatch.llm``: apply one operator to a folder of corpus tables."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from rotorwatch.llm import queries
from rotorwatch.session import create_spark_session
from rotorwatch.sources.files import HadoopFileSystem
from rotorwatch.workspace import scratch_scope

JOBS = {
    "neighbours": queries.embedding_neighbours,
    "quality": queries.quality_scores,
    "mix": queries.source_mix,
    "licenses": queries.stated_licenses,
    "similar-vectors": queries.embedding_groups,
    "similar-texts": queries.near_duplicate_groups,
    "urls": queries.url_verdicts,
    "tokens": queries.token_digests,
    "lines": queries.deduplicated_lines,
    "shards": queries.shard_manifest,
}


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse and validate the arguments, exiting before Spark starts if they are invalid."""
    parser = argparse.ArgumentParser(
        prog="python -m rotorwatch.llm", description=queries.__doc__
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        add_argument = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0]
        ).add_argument
        add_argument(
            "--tables",
            required=True,
            metavar="FOLDER",
            help="where the Parquet tables lie",
        )
        add_argument(
            "--output",
            required=True,
            metavar="FOLDER",
            help="new folder for the result",
        )
    return parser.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the job and write its result as Parquet. Fail fast if the output path already exists."""
    if HadoopFileSystem(spark).exists(args.output):
        raise FileExistsError(f"{args.output} exists already")
    with scratch_scope():
        JOBS[args.job](spark, args.tables).write.parquet(args.output)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    args = parse_arguments(argv)
    with create_spark_session() as spark:
        run(spark, args)


if __name__ == "__main__":
    main()
