"""Folder operations on any file system that Spark can read: local, HDFS or an object store."""

import re
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

# Matches the string form of a Hadoop FileStatus. Only files have a length.
_FILE_STATUS_PATTERN = re.compile(
    r"path=(.*/.*); isDirectory=(?:true|false; length=(\d+));", re.DOTALL
)


class Folder:
    """A folder accessed through the Hadoop FileSystem API, using the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._java("org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, in the format Spark uses to report file paths."""
        return self._files.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._files.exists(self._path):
            return []
        return sorted(uri.rpartition("/")[2] for uri, _ in self._entries(self._path))

    def files(self) -> Iterator[tuple[str, int]]:
        """Recursively yield the URI and size of every file, including files that Spark ignores."""
        pending = [self._path]
        while pending:
            for uri, size in self._entries(pending.pop()):
                if size is None:
                    pending.append(self._java("org.apache.hadoop.fs.Path")(uri))
                else:
                    yield uri, size

    def mark(self, name: str) -> None:
        """Create an empty marker file, failing if it already exists."""
        self._files.create(self._entry(name), False).close()

    def publish(self, name: str, content: str) -> None:
        """Atomically create a small file, failing if it already exists."""
        temp_path = self._entry(f"_draft-{uuid.uuid4().hex}")
        target_path = self._entry(name)
        stream = self._files.create(temp_path, False)
        stream.write(content.encode())
        stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{target_path.toString()} could not be created")

    def read(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._files.open(self._entry(name))
        try:
            return self._java("org.apache.commons.io.IOUtils").toString(stream, "UTF-8")
        finally:
            stream.close()

    def remove(self, name: str = "") -> None:
        """Delete the folder or one of its entries. Use only on paths the caller just created."""
        self._files.delete(self._entry(name), True)

    def remove_at_exit(self) -> None:
        """Like `remove`, but deferred until the application exits."""
        self._files.deleteOnExit(self._path)

    def _entry(self, name: str):
        return self._path.suffix(f"/{name}")

    def _entries(self, path) -> list[tuple[str, int | None]]:
        """Return the URI and size of each entry. The size is None for folders."""
        statuses = self._files.listStatus(path)
        # Fetching one string from the JVM is much faster than fetching thousands of objects.
        serialized = (
            self._java("scala.Predef").genericWrapArray(statuses).mkString("\0")
        )
        matches = [
            _FILE_STATUS_PATTERN.search(entry)
            for entry in serialized.split("\0")
            if entry
        ]
        if all(matches):
            return [(match[1], match[2] and int(match[2])) for match in matches]
        # Fall back to per-entry calls: statuses on mounted file systems have no parseable string form.
        return [
            (s.getPath().toString(), None if s.isDirectory() else s.getLen())
            for s in statuses
        ]

    def _java(self, class_name: str):
        return getattr(self._jvm, class_name)
