"""Directory listing and small text file I/O on any file system accessible to the session.

PySpark has no API for these, so this is the only module that calls Hadoop's ``FileSystem``.
"""

import uuid
from copy import copy

from pyspark.sql import SparkSession

from legible.session import require_classic


class SharedPath:
    """A file or folder on the cluster's storage: HDFS, an object store or a mounted disk."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        require_classic(spark)
        self._location = str(location).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._location)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> "SharedPath":
        child = copy(self)
        child._location, child._path = f"{self}/{name}", self._path.suffix(f"/{name}")
        return child

    def qualified(self) -> str:
        """Return the fully qualified URI, so that equivalent paths compare equal."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_empty(self) -> bool:
        """Return whether this path is an empty folder."""
        return not self._fs.listStatusIterator(self._path).hasNext()

    def names(self) -> list[str]:
        """Return this folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the total size of this file or folder in bytes."""
        return self._fs.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Write this file atomically by renaming a temporary file. It must not exist yet."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(self._location)

    def move_to(self, target: "SharedPath") -> None:
        """Rename this file or folder. The target must not exist yet."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"{self} could not be moved to {target}")


class TemporaryFolder(SharedPath):
    """A new, uniquely named folder. It is the only kind of path that this library deletes."""

    def __init__(
        self, spark: SparkSession, parent: str, prefix: str = "temporary"
    ) -> None:
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")

    def discard(self) -> None:
        self._fs.delete(self._path, True)
