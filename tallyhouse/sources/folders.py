"""Helpers for small files and folders on any Hadoop file system (local, HDFS, S3, ...)."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A handle to a folder that may not exist yet. Names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._root = self._hadoop.Path(str(path))
        self._fs = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the direct children that match a glob pattern."""
        return [
            entry.getPath().getName()
            for entry in self._fs.globStatus(self._child(pattern))
        ]

    def size_bytes(self) -> int:
        """Return the total size of the folder's contents, or 0 if it does not exist."""
        if not self._fs.exists(self._root):
            return 0
        return self._fs.getContentSummary(self._root).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_file(self, name: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._fs.create(self._child(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a text file atomically. Return False if it already exists."""
        temp_name = f"draft-{uuid4().hex}"
        self.create_file(temp_name, text.encode())
        if not self.exists(name) and self._fs.rename(
            self._child(temp_name), self._child(name)
        ):
            return True
        if not self.exists(name):
            raise OSError(f"could not rename {temp_name} to {name}")
        return False

    def move(self, name: str, destination: str) -> None:
        """Move a file within the same file system, failing if the destination exists."""
        target = self._fs.makeQualified(self._hadoop.Path(destination))
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._child(name), target):
            raise OSError(f"could not move {name} to {destination}")

    def create_temporary(self, prefix: str) -> tuple[str, Callable[[], None]]:
        """Create a uniquely named subfolder that is deleted when the application exits.

        Returns its path and a cleanup function that deletes it earlier.
        """
        temp_path = self._child(f"{prefix}-{uuid4().hex}")
        self._fs.mkdirs(temp_path)
        self._fs.deleteOnExit(temp_path)

        def cleanup() -> None:
            self._fs.delete(temp_path, True)
            self._fs.cancelDeleteOnExit(temp_path)

        return temp_path.toString(), cleanup

    def _child(self, name: str):
        return self._fs.makeQualified(self._hadoop.Path(self._root, name))
