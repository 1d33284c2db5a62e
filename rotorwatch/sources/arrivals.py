"""Manifest-based streaming ingestion of file deliveries.

A producer writes its files anywhere in a landing folder, then adds a manifest to the ``manifests``
subfolder: a text file listing those files or their folders, one per line. The stream watches only
the manifests, so listing cost and checkpoint state scale with the number of deliveries rather than
files, and partially written deliveries are never read. A backlog is processed a few complete
deliveries at a time, in the order their manifests were written.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from rotorwatch.sources.files import HadoopFileSystem, join_path
from rotorwatch.validation import require_positive

MANIFEST_FOLDER = "manifests"
DELIVERIES_PER_BATCH = 4

# By default Spark skips files a week older than the newest, and copied files keep their mtime.
LANDING_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Arrivals:
    """A streaming DataFrame and a function that loads the data rows for each micro-batch.

    Use ``Arrivals(df)`` when the stream already contains the data, e.g. from a message queue.
    """

    stream: DataFrame
    rows_of: Transform = lambda batch: batch

    def transform(self, func: Transform) -> "Arrivals":
        """Return a new source that applies ``func`` to the rows of each micro-batch."""
        return Arrivals(self.stream, lambda batch: func(self.rows_of(batch)))

    def union(self, other: "Arrivals") -> "Arrivals":
        """Union two sources under one checkpoint, filling missing columns with null."""
        sources = {"left": self, "right": other}

        def union_by_name(left: DataFrame, right: DataFrame) -> DataFrame:
            return left.unionByName(right, allowMissingColumns=True)

        def load_source_rows(batch: DataFrame, name: str) -> DataFrame:
            return sources[name].rows_of(
                batch.filter(col(name).isNotNull()).select(f"{name}.*")
            )

        tagged_streams = (
            source.stream.select(struct("*").alias(name))
            for name, source in sources.items()
        )
        return Arrivals(
            union_by_name(*tagged_streams),
            lambda batch: union_by_name(
                *(load_source_rows(batch, name) for name in sources)
            ),
        )


def init_landing_folder(spark: SparkSession, folder: str) -> str:
    """Create the manifest subfolder so that a stream can start before the first delivery."""
    HadoopFileSystem(spark).make_folder(join_path(folder, MANIFEST_FOLDER))
    return folder


def write_manifest(
    spark: SparkSession, folder: str, name: str, paths: Sequence[str] = ()
) -> None:
    """Atomically write the manifest for a complete delivery.

    ``paths`` are relative to the landing ``folder`` and default to its subfolder ``name``. Raises
    an error if the manifest already exists or any path is missing.
    """
    fs, paths = HadoopFileSystem(spark), paths or [name]
    manifest_dir = join_path(folder, MANIFEST_FOLDER)
    if name.startswith(("_", ".")) or "/" in name:
        raise ValueError(f"a stream would not see a manifest called {name!r}")
    if fs.exists(join_path(manifest_dir, name)):
        raise FileExistsError(f"the delivery {name} was announced before")
    if missing_paths := [
        path for path in paths if not fs.exists(join_path(folder, path))
    ]:
        raise FileNotFoundError(f"not in {folder}: {', '.join(missing_paths)}")
    fs.write_text(join_path(manifest_dir, f".{name}"), "\n".join(paths))
    fs.move(join_path(manifest_dir, f".{name}"), join_path(manifest_dir, name))


def read_manifest_stream(
    spark: SparkSession,
    folder: str,
    read_paths: Callable[[list[str]], DataFrame],
    per_batch: int = DELIVERIES_PER_BATCH,
) -> Arrivals:
    """Stream up to ``per_batch`` deliveries per micro-batch, loading them with ``read_paths``."""
    require_positive("per_batch", per_batch)

    def load_batch(manifest_lines: DataFrame) -> DataFrame:
        paths = {
            join_path(folder, line)
            for (line,) in manifest_lines.collect()
            if line.strip()
        }
        return read_paths(sorted(paths))

    reader = spark.readStream.options(**LANDING_OPTIONS, maxFilesPerTrigger=per_batch)
    return Arrivals(reader.text(join_path(folder, MANIFEST_FOLDER)), load_batch)
