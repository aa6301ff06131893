"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system accessible to the session."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(location)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def holds(self, name: str) -> bool:
        return self._file_system.exists(self._path_class(self._path, name))

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size in bytes of all files in the directory."""
        return self._file_system.getContentSummary(self._path).getLength()

    def move_to(self, location: str) -> None:
        """Move the directory to ``location``, which must not already exist."""
        target_path = self._path_class(location)
        self._file_system.mkdirs(target_path.getParent())
        if self._file_system.exists(target_path) or not self._file_system.rename(
            self._path, target_path
        ):
            raise FileExistsError(location)

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._path_class(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Fails if the file already exists."""
        temp_path = self._path_class(self._path, f"_{uuid4().hex}")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        target_path = self._path_class(self._path, name)
        if self.holds(name) or not self._file_system.rename(temp_path, target_path):
            raise FileExistsError(target_path.toString())


class TemporaryFolder(Folder):
    """A new directory that is deleted on application exit, unless removed earlier."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        if self.exists():
            raise FileExistsError(location)
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)
