"""Directory and small text file operations using Spark's Hadoop file system configuration."""

import uuid

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``root``: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system.exists(self._path(path))

    def names(self, directory: str, pattern: str = "*") -> list[str]:
        """Return the sorted matching names in ``directory``, or an empty list if it is missing."""
        return [
            status.getPath().getName() for status in self._matches(directory, pattern)
        ]

    def last_name(self, directory: str, pattern: str) -> str | None:
        """Return the lexicographically last matching name in ``directory``, if any."""
        statuses = self._matches(directory, pattern)
        return statuses[-1].getPath().getName() if statuses else None

    def read(self, path: str) -> str:
        """Read a small text file into memory."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, path: str, text: str) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def make_folder(self, directory: str) -> None:
        """Create a directory and its parents if it does not exist."""
        if not self.exists(directory):
            self._system.mkdirs(self._path(directory))

    def move(self, source: str, target: str) -> None:
        """Move a file or directory to ``target``, which must not exist."""
        self.make_folder(target.rpartition("/")[0])
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise FileExistsError(
                f"{target} exists already; is another job writing there?"
            )

    def _matches(self, directory: str, pattern: str):
        return self._system.globStatus(self._path(f"{directory}/{pattern}"))
