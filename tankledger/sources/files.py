"""File system operations not provided by Spark's readers and writers."""

import json
import threading
import uuid
from contextlib import closing
from functools import partial
from typing import Any

from pyspark.sql import SparkSession

_NUMBERING_LOCK = threading.Lock()


class Files:
    """Hadoop FileSystem wrapper for any storage the session can access, such as HDFS or an object store."""

    def __init__(self, spark: SparkSession):
        self._class = partial(getattr, spark._jvm)
        self._path = self._class("org.apache.hadoop.fs.Path")
        self._settings = spark._jsc.hadoopConfiguration()

    def _locate(self, location: str) -> tuple:
        path = self._path(location)
        return path.getFileSystem(self._settings), path

    def qualified(self, location: str) -> str:
        """Return the fully qualified URI, including the scheme and absolute path."""
        fs, path = self._locate(location)
        return fs.makeQualified(path).toString()

    def exists(self, location: str) -> bool:
        fs, path = self._locate(location)
        return fs.exists(path)

    def is_file(self, location: str) -> bool:
        fs, path = self._locate(location)
        return fs.isFile(path)

    def glob(self, pattern: str) -> list[str]:
        """Return matching paths, fetched as one string because per-path Py4J calls cost more than the listing."""
        fs, path = self._locate(pattern)
        if not (statuses := fs.globStatus(path)):
            return []
        paths = self._class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        return (
            self._class("scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
            .split("\0")
        )

    def size(self, location: str) -> int:
        fs, path = self._locate(location)
        return fs.getLength(path)

    def modified_at(self, location: str) -> int:
        fs, path = self._locate(location)
        return fs.getFileStatus(path).getModificationTime()

    def rename(self, location: str, target: str) -> None:
        """Rename a file or directory. The target must not already exist."""
        fs, path = self._locate(location)
        if self.exists(target) or not fs.rename(path, self._path(target)):
            raise OSError(f"Could not rename {location} to {target}.")

    def remove(self, location: str) -> None:
        """Recursively delete a directory. Intended only for output the caller has just written."""
        fs, path = self._locate(location)
        fs.delete(path, True)

    def read_json(self, location: str) -> Any:
        fs, path = self._locate(location)
        with closing(fs.open(path)) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def write_json(self, location: str, value: Any) -> None:
        """Atomically write a JSON file. The file must not already exist."""
        fs, temp_path = self._locate(f"{location}.{uuid.uuid4().hex}.draft")
        with closing(fs.create(temp_path)) as stream:
            stream.write(json.dumps(value).encode())
        self.rename(temp_path.toString(), location)

    def read_note(self, directory: str) -> Any:
        """Return the value from the latest JSON metadata file in `directory`, or None if there is none."""
        metadata_paths = self.glob(f"{directory}/*.json")
        return self.read_json(max(metadata_paths)) if metadata_paths else None

    def write_note(self, directory: str, value: Any) -> None:
        """Write a small metadata value to a new, sequentially numbered JSON file."""
        with _NUMBERING_LOCK:
            sequence_numbers = [
                int(path[-14:-5]) for path in self.glob(f"{directory}/*.json")
            ]
            self.write_json(
                f"{directory}/{max(sequence_numbers, default=-1) + 1:09}.json", value
            )
