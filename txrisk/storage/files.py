"""Utilities for small files and directories, using the session's configured Hadoop file systems."""

from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on a local disk, HDFS or an object store. Entry names are relative to its path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, name: str = "") -> bool:
        """Return whether the entry exists. Checks the directory itself if ``name`` is omitted."""
        return self._fs.exists(self._entry(name))

    def make(self, name: str = "") -> None:
        """Create a subdirectory and any missing parents."""
        self._fs.mkdirs(self._entry(name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted, non-hidden entry names in a subdirectory, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        entries = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._entry(name))
        )
        return sorted(entry for entry in entries if not entry.startswith((".", "_")))

    def read_text(self, name: str) -> str:
        """Read a UTF-8 text file."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def uri(self, name: str = "") -> str:
        """Return the fully qualified URI of an entry, which resolves the same way on every node."""
        return self._fs.makeQualified(self._entry(name)).toString()

    def create_text(self, name: str, text: str) -> None:
        """Write a UTF-8 text file using :meth:`create`."""
        self.create(name, text.encode())

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        target_path = self._entry(name)
        temp_path = self._hadoop_path(target_path.getParent(), f".{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name}")

    def move(self, names: Iterable[str], source: str, target: str) -> None:
        """Move ``names`` in order from subdirectory ``source`` to subdirectory ``target``, skipping missing entries."""
        for name in names:
            if self.exists(f"{source}/{name}"):
                self.make(target)
                if not self._fs.rename(
                    self._entry(f"{source}/{name}"), self._entry(f"{target}/{name}")
                ):
                    raise OSError(f"{name} could not be moved to {self.path}/{target}.")

    def reserve(self, prefix: str) -> "OwnedFolder":
        """Return a handle to a uniquely named subdirectory without creating it."""
        return OwnedFolder(self, prefix)

    def _entry(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


class OwnedFolder:
    """A uniquely named directory written by this run. The library never deletes any other kind of directory."""

    def __init__(self, parent: Folder, prefix: str):
        self._parent = parent
        self.name = f"{prefix}-{uuid4().hex}"
        self.path = f"{parent.path}/{self.name}"

    def discard(self) -> None:
        """Delete the directory recursively."""
        self._parent._fs.delete(self._parent._entry(self.name), True)
