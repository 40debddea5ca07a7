"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory or single file, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def total_bytes(self) -> int:
        """Return the total size of all files under this path."""
        return self._fs.getContentSummary(self._path).getLength()

    def largest_file_bytes(self) -> int:
        """Return the size of the largest file, searching recursively, or 0 if there are no files."""
        files = self._fs.listFiles(self._path, True)
        max_bytes = 0
        while files.hasNext():
            max_bytes = max(max_bytes, files.next().getLen())
        return max_bytes

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the path does not exist."""
        if not self._fs.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def has(self, name: str) -> bool:
        """Return whether the directory contains an entry with this name."""
        return self._fs.exists(self._path.suffix(f"/{name}"))

    def read_text(self, name: str) -> str:
        """Read a small text file from the directory."""
        stream = self._fs.open(self._path.suffix(f"/{name}"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
        target_path = self._path.suffix(f"/{name}")
        temp_path = self._path.suffix(f"/.draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(target_path.toString())
