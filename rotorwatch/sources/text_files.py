"""Write text files with names taken from the data, which Spark's built-in writers cannot do."""

import posixpath
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from rotorwatch.sources.files import HadoopFileSystem


def write_text_files(lines: DataFrame, output_dir: str) -> None:
    """Write one UTF-8 file per ``path``, containing its ``line_text`` ordered by ``line_no``.

    Spark sorts the lines and tasks stream them out, so no file has to fit in memory. Each file is
    renamed from a hidden temporary path, so failed or retried tasks never expose partial output.
    ``output_dir`` must be on a file system that Arrow supports: local, HDFS, S3, GCS or Azure.
    """
    uri = (
        HadoopFileSystem(lines.sparkSession)
        .uri(output_dir)
        .replace("s3a://", "s3://", 1)
    )

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
        for batch in batches:
            runs, start = pc.run_end_encode(batch["path"]), 0
            for path, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                yield path, "\n".join(
                    [*batch["line_text"][start:end].to_pylist(), ""]
                ).encode()
                start = end

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for path, file_chunks in groupby(iter_chunks(batches), key=itemgetter(0)):
            target_path = posixpath.join(root, path)
            temp_path = posixpath.join(
                posixpath.dirname(target_path), f".{uuid.uuid4().hex}"
            )
            fs.create_dir(posixpath.dirname(target_path))
            with fs.open_output_stream(temp_path, compression=None) as stream:
                for _, chunk in file_chunks:
                    stream.write(chunk)
            fs.move(temp_path, target_path)
            yield pa.record_batch({"path": [path]})

    sorted_lines = lines.repartition("path").sortWithinPartitions("path", "line_no")
    sorted_lines.select("path", "line_text").mapInArrow(
        write_partition, "path string"
    ).count()
