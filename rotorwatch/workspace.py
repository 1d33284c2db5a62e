"""Durable intermediate results.

A DataFrame reused by several branches or iterations is written once to the shared folder set by
``spark.checkpoint.dir``. Nothing is cached on executors, so losing one costs only its running
tasks, and no job leaves memory pinned in the caller's session.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from rotorwatch.sources.dense import CODEC, read_dense
from rotorwatch.sources.files import HadoopFileSystem, TemporaryFolder, join_path

_scoped_scratch_folders: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_folder = HadoopFileSystem(spark).make_temporary_folder(
            tempfile.gettempdir(), "rotorwatch"
        )
        temp_folder.remove_at_exit()
        folder = temp_folder.path
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty scratch folder in shared storage and return its path.

    It is deleted when the enclosing :func:`scratch_scope` exits, or otherwise at application exit.
    """
    folder = HadoopFileSystem(spark).make_temporary_folder(
        get_checkpoint_folder(spark), "rotorwatch"
    )
    if (scoped_folders := _scoped_scratch_folders.get()) is None:
        folder.remove_at_exit()
    else:
        scoped_folders.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block on exit.

    Jobs that persist their results wrap each step in a scope, so that a long-running stream
    retains the intermediate results of only one batch.
    """
    scoped_folders: list[TemporaryFolder] = []
    token = _scoped_scratch_folders.set(scoped_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in scoped_folders:
            folder.remove()


def checkpoint(df: DataFrame) -> DataFrame:
    """Compute an aggregate or other small DataFrame once and truncate its lineage."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def materialise(df: DataFrame) -> DataFrame:
    """Materialise a large DataFrame as Parquet, so that later scans read only what they need."""
    return _write_and_read(df, create_scratch_folder(df.sparkSession))


def materialise_dense(df: DataFrame) -> DataFrame:
    """Like :func:`materialise`, for rows that compress to a few bytes each, such as readings."""
    path = join_path(create_scratch_folder(df.sparkSession), "rows")
    df.write.parquet(path, compression=CODEC)
    return read_dense(df.sparkSession, [path], df.schema)


def materialise_step(
    spark: SparkSession, step: Callable[..., DataFrame], *args
) -> DataFrame:
    """Materialise ``step(*args)`` and delete the scratch folders that the step created."""
    folder = create_scratch_folder(spark)
    with scratch_scope():
        return _write_and_read(step(*args), folder)


def _write_and_read(df: DataFrame, folder: str) -> DataFrame:
    path = join_path(folder, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
