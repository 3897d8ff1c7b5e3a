"""File system operations missing from Spark's readers and writers, for any supported storage."""

import re
from typing import NamedTuple, Self

from pyspark.sql import SparkSession

# Matches Hadoop's FileStatus.toString() output. Mounted file systems omit the path.
_FILE_STATUS_PATTERN = re.compile(
    r"\{path=(\S+:/.*); isDirectory=(true|false)(?:; length=(\d+))?", re.DOTALL
)


class FileStatus(NamedTuple):
    """Metadata for a file or directory in a listing."""

    path: str
    is_folder: bool
    size: int


class HadoopPath:
    """A path accessed through the session's Hadoop connectors. Deletion is not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        unqualified = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._fs = unqualified.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(unqualified)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> Self:
        return HadoopPath(self._spark, f"{self}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> Self:
        return HadoopPath(self._spark, self._path.getParent().toString())

    @property
    def escaped_path(self) -> str:
        """The path without scheme and host, URL-encoded as in Spark's `_metadata.file_path`."""
        return self._path.toUri().getRawPath()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._path)

    def matches(self) -> list[FileStatus]:
        """Expand this path as a glob pattern and return the matching entries."""
        return self._entries(self._fs.globStatus(self._path))

    def entries(self) -> list[FileStatus]:
        """List the contents of this directory."""
        return self._entries(self._fs.listStatus(self._path))

    def children(self) -> list[str]:
        """Return the sorted names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(entry.path.rpartition("/")[2] for entry in self.entries())

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str = "") -> None:
        """Create a small text file, failing if it already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: Self) -> None:
        """Rename this path to `target`, failing if `target` already exists."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"Could not rename {self} to {target}")

    def _entries(self, statuses) -> list[FileStatus]:
        """Parse Hadoop file statuses, fetched as one string to avoid slow per-entry JVM calls."""
        wrap_array = getattr(self._spark._jvm, "scala.Predef").genericWrapArray
        status_strings = (
            wrap_array(statuses).mkString("\0").split("\0") if statuses else []
        )
        entries = []
        for index, match in enumerate(map(_FILE_STATUS_PATTERN.search, status_strings)):
            if match:
                entries.append(
                    FileStatus(match[1], match[2] == "true", int(match[3] or 0))
                )
            else:
                status = statuses[index]
                entries.append(
                    FileStatus(
                        status.getPath().toString(),
                        status.isDirectory(),
                        status.getLen(),
                    )
                )
        return entries
