"""File system operations that Spark's readers and writers don't provide."""

from __future__ import annotations

from pyspark.sql import SparkSession


class HadoopFolder:
    """A directory accessed through the Hadoop FileSystem API, using the cluster's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def has(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted entry names matching a glob, or ``[]`` if the directory is missing."""
        return sorted(status.getPath().getName() for status in self._matches(pattern))

    def count(self, pattern: str) -> int:
        return len(self._matches(pattern))

    def size(self, name: str) -> int:
        """Return the total size of a file or directory tree in bytes."""
        return self._files.getContentSummary(self._entry(name)).getLength()

    def remove(self, name: str) -> None:
        """Recursively delete an entry. Only use on paths the caller created in the same run."""
        self._files.delete(self._entry(name), True)

    def make(self, name: str = "") -> None:
        """Create a subdirectory, or the directory itself, if it doesn't exist."""
        self._files.mkdirs(self._entry(name))

    def mark(self, name: str) -> None:
        """Create an empty marker file to record that a step is complete."""
        self._files.create(self._entry(name)).close()

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry. Raise ``OSError`` if the destination exists or the rename fails."""
        if self.has(new_name) or not self._files.rename(
            self._entry(name), self._entry(new_name)
        ):
            raise OSError(f"cannot rename {name} to {new_name} in {self.path}")

    def _matches(self, pattern: str):
        return self._files.globStatus(self._entry(pattern)) or []

    def _entry(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
