"""File utilities built on the Hadoop FileSystem API, so they work on any storage that Spark can read and write."""

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession


class ManagedFolder(NamedTuple):
    """A subfolder created by this run. The library can `remove` only these folders and their entries."""

    name: str
    location: str
    remove: Callable[..., None]


class Folder:
    """A folder on any file system available to the session. Names are paths relative to this folder."""

    def __init__(self, spark: SparkSession, location: str):
        sc = spark.sparkContext
        self._path = sc._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(location).getFileSystem(sc._jsc.hadoopConfiguration())
        self.location: str = self._files.makeQualified(self._path(location)).toString()

    def _at(self, name: str):
        return self._path(f"{self.location}/{name}")

    def is_file(self, name: str) -> bool:
        """Return whether `name` exists and is a regular file."""
        return self._files.isFile(self._at(name))

    def names(self, name: str) -> list[str]:
        """Return the sorted entry names of a subfolder, or an empty list if it does not exist."""
        path = self._at(name)
        if not self._files.exists(path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(path)
        )

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files in a subfolder."""
        return self._files.getContentSummary(self._at(name)).getLength()

    def file_sizes(self, name: str, suffix: str) -> list[int]:
        """Return the size in bytes of each file in a subfolder whose name ends in `suffix`."""
        entries = self._files.listStatus(self._at(name))
        return [
            entry.getLen()
            for entry in entries
            if entry.getPath().getName().endswith(suffix)
        ]

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a text file. Raises FileExistsError if it already exists."""
        temp_path = self._at(f"{name}.{uuid.uuid4().hex}.draft")
        target_path = self._at(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            self._files.delete(temp_path, False)
            raise FileExistsError(f"{self.location}/{name}")

    def new_subfolder(self, prefix: str) -> ManagedFolder:
        """Allocate a managed subfolder path with a unique name."""
        name = f"{prefix}{uuid.uuid4().hex}"

        def remove(part: str = "") -> None:
            self._files.delete(self._at(f"{name}/{part}"), True)

        return ManagedFolder(name, f"{self.location}/{name}", remove)
