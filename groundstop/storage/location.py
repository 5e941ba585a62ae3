"""A minimal Hadoop FileSystem wrapper for any storage that Spark can access."""

from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or folder on a Hadoop-compatible file system."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def uri(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._store.makeQualified(self._handle).toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._store.exists(self._handle)

    def size(self) -> int:
        """Return the total size in bytes of the files at this path, or 0 if there are none."""
        return (
            self._store.getContentSummary(self._handle).getLength()
            if self.exists()
            else 0
        )

    def make_folder(self) -> "Location":
        """Create this folder and its parents if they do not exist."""
        self._store.mkdirs(self._handle)
        return self

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths matching a glob such as ``*.json`` or ``a=*/b=*``."""
        statuses = self._store.globStatus((self / pattern)._handle) or []
        paths = [status.getPath().toString() for status in statuses]
        depth = pattern.count("/") + 1
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def find_last(self, pattern: str) -> "Location | None":
        """Return the last glob match in name order, or ``None`` if nothing matches."""
        statuses = self._store.globStatus((self / pattern)._handle)
        return (
            Location(self.spark, statuses[len(statuses) - 1].getPath().toString())
            if statuses
            else None
        )

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._store.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file. Raises ``FileExistsError`` if it already exists."""
        temp_file = Location(self.spark, f"{self.path}.{uuid4().hex}.draft")
        stream = self._store.create(temp_file._handle, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: "Location") -> None:
        """Rename this file or folder. Raises ``FileExistsError`` if the target exists."""
        if not target.exists() and self._store.rename(self._handle, target._handle):
            return
        if target.exists():
            raise FileExistsError(target.path)
        raise OSError(f"could not move {self.path} to {target.path}")

    @cached_property
    def _handle(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _store(self) -> JavaObject:
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())


class ManagedFolder(Location):
    """A folder that this application created and can therefore safely delete."""

    def discard(self) -> None:
        """Delete the folder and its contents immediately."""
        self._store.delete(self._handle, True)
        self._store.cancelDeleteOnExit(self._handle)


class TemporaryFolder(ManagedFolder):
    """A unique folder created under ``parent`` and deleted when the application exits."""

    def __init__(self, parent: Location, prefix: str) -> None:
        super().__init__(parent.spark, (parent / f"{prefix}-{uuid4().hex}").path)
        self.make_folder()
        self._store.deleteOnExit(self._handle)
