"""Directory operations on Hadoop-compatible file systems.

New data is written to a hidden staging directory and then renamed, so readers never see a partial
write. Nothing is ever deleted or overwritten.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._location)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._system.isFile(self._location)

    def mounted_path(self) -> str | None:
        """Return the local file system path, or None for remote storage."""
        uri = self._system.makeQualified(self._location).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._system.getContentSummary(self._location).getLength()

    def make(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._system.mkdirs(self._location)

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding hidden entries that Spark ignores."""
        if not self.exists():
            return []
        names = [
            entry.getPath().getName()
            for entry in self._system.listStatus(self._location)
        ]
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def create(self, write_fn: Callable[[str], object]) -> None:
        """Call ``write_fn`` on a staging path and rename it to this path, which must not exist."""
        self.require_free()
        parent = self._location.getParent().toString()
        staging_dir = Folder(self.spark, f"{parent}/_draft-{uuid.uuid4().hex}")
        write_fn(staging_dir.path)
        staging_dir.move_to(self)

    def move_to(self, target: "Folder") -> None:
        """Rename this file or directory to ``target``, which must not exist."""
        target.require_free()
        self._system.mkdirs(target._location.getParent())
        if not self._system.rename(self._location, target._location):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def move_files_into(self, target: "Folder") -> None:
        """Move all data files into ``target``, preserving their relative paths."""
        for name in self.names():
            source, destination = self / name, target / name
            if destination.exists() and not source.is_file():
                source.move_files_into(destination)
            else:
                source.move_to(destination)

    def require_free(self) -> None:
        """Raise ``FileExistsError`` if this path already exists."""
        if self.exists():
            raise FileExistsError(f"{self.path} already exists")
