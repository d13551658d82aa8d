"""File system operations used by the jobs, for any storage that Spark can read."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


class SharedPath:
    """A path resolved through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def root(self) -> SharedPath:
        """Return the root directory of this path's file system."""
        return SharedPath(
            self._spark, self._files.makeQualified(self._new_path("/")).toString()
        )

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern. A literal path matches itself if it exists."""
        return [
            status.getPath().toString()
            for status in self._files.globStatus(self._path) or []
        ]

    def empty_files(self) -> Iterator[str]:
        """Yield the zero-byte files at or under this path."""
        statuses = self._files.listFiles(self._path, True)
        while statuses.hasNext():
            if not (status := statuses.next()).getLen():
                yield status.getPath().toString()

    def uri(self) -> str:
        """Return the URI, including scheme and authority, for libraries other than Spark."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths under this directory that match ``pattern``."""
        statuses = self._files.globStatus(self._new_path(self._path, pattern)) or []
        return sorted(status.getPath().toString() for status in statuses)

    def glob_backwards(self, pattern: str) -> Iterator[str]:
        """Like :meth:`glob`, but in reverse order and fetching paths from the JVM lazily."""
        statuses = self._files.globStatus(self._new_path(self._path, pattern)) or []
        return (
            statuses[i].getPath().toString() for i in reversed(range(len(statuses)))
        )

    def read_text(self) -> str:
        with closing(self._files.open(self._path)) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, text: str) -> None:
        """Write a small text file at this path; fails if it already exists."""
        with closing(self._files.create(self._path, False)) as stream:
            stream.write(text.encode())

    def has_match(self, pattern: str) -> bool:
        return bool(self._files.globStatus(self._new_path(self._path, pattern)))

    def create_marker(self) -> None:
        """Create an empty file at this path; fails if it already exists."""
        self._files.create(self._path, False).close()

    def create_temporary_folder(self) -> None:
        """Create a new directory at this path that is deleted when the process exits."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete this path recursively. Only for this process's scratch tables, never outputs."""
        self._files.delete(self._path, True)
