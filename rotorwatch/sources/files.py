"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def join_path(folder: str, *parts: str) -> str:
    """Join path parts as strings, since ``pathlib`` turns ``s3a://bucket`` into ``s3a:/bucket``."""
    return "/".join([str(folder).rstrip("/"), *parts])


class HadoopFileSystem:
    """Wrapper for Hadoop's FileSystem API that uses the session's configuration and credentials."""

    def __init__(self, spark: SparkSession):
        sc = spark.sparkContext
        self._path = sc._jvm.org.apache.hadoop.fs.Path
        self._configuration = sc._jsc.hadoopConfiguration()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def uri(self, path: str) -> str:
        """Return the fully qualified URI, using the default file system if none is specified."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toUri().toASCIIString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def make_folder(self, path: str) -> None:
        """Create a folder and its parents if they do not exist."""
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def make_temporary_folder(self, parent: str, prefix: str) -> "TemporaryFolder":
        """Create a uniquely named folder under ``parent``."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        path = join_path(parent, name)
        self.make_folder(path)
        return TemporaryFolder(name, path, *self._locate(path))

    def names_in(self, folder: str) -> list[str]:
        """List a folder's entry names in sorted order, excluding those Spark treats as hidden."""
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder, failing if ``target`` already exists."""
        fs, hadoop_path = self._locate(target)
        if fs.exists(hadoop_path) or not fs.rename(self._path(source), hadoop_path):
            raise OSError(f"could not move {source} to {target}")

    def write_json(self, path: str, value: Any) -> None:
        """Write a small control file as JSON."""
        self.write_text(path, json.dumps(value))

    def write_text(self, path: str, text: str) -> None:
        """Write a small control file."""
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def read_json(self, path: str) -> Any:
        """Read a control file. Return None if it is missing or an interruption truncated it."""
        fs, hadoop_path = self._locate(path)
        if not fs.exists(hadoop_path):
            return None
        stream = fs.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        except json.JSONDecodeError:
            return None
        finally:
            stream.close()


class TemporaryFolder:
    """A temporary folder created by the current run. The library deletes no other paths."""

    def __init__(self, name: str, path: str, fs, hadoop_path):
        self.name, self.path = name, path
        self._system, self._location = fs, hadoop_path

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Delete the folder when the application exits."""
        self._system.deleteOnExit(self._location)
