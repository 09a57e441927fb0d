"""Folder listings and small marker files on any file system that Spark supports."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import SparkSession

# Fully qualified URIs of the temporary folders created by this process.
_TEMP_PATHS: list[str] = []


class Folder:
    """A folder accessed via the session's Hadoop configuration. Does not process table rows."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def address(self, name: str = "") -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._system.makeQualified(self._at(name)).toString()

    def exists(self, name: str = "") -> bool:
        """Return whether the named file or folder exists."""
        return self._system.exists(self._at(name))

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted names of a subfolder's direct children, or ``[]`` if it is missing."""
        if not self.exists(subfolder):
            return []
        statuses = self._system.listStatus(self._at(subfolder))
        return sorted(status.getPath().getName() for status in statuses)

    def count(self, pattern: str) -> int:
        """Count the files and folders matching a glob pattern."""
        return len(self._system.globStatus(self._at(pattern)))

    def size(self, name: str = "") -> int:
        """Return the size in bytes of a file, or the recursive total for a folder."""
        return self._system.getContentSummary(self._at(name)).getLength()

    def file_sizes(self, name: str) -> dict[str, int]:
        """Map relative paths to sizes in bytes, for a single file or a subfolder's data files."""
        if self._system.getFileStatus(self._at(name)).isFile():
            return {name: self.size(name)}
        statuses = self._system.listStatus(self._at(name))
        sizes = {status.getPath().getName(): status.getLen() for status in statuses}
        return {
            f"{name}/{file}": size
            for file, size in sizes.items()
            if file[0] not in "._"
        }

    def empty_files(self, pattern: str) -> dict[str, datetime]:
        """Return the modification time of each zero-byte file matching a glob pattern."""
        return {
            item.getPath().toString(): datetime.fromtimestamp(
                item.getModificationTime() / 1e3, UTC
            )
            for item in self._system.globStatus(self._at(pattern))
            if item.getLen() == 0
        }

    def create(self, subfolder: str = "") -> None:
        """Create a subfolder and any missing parents."""
        self._system.mkdirs(self._at(subfolder))

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or folder; fail if the destination already exists."""
        if self.exists(new_name) or not self._system.rename(
            self._at(name), self._at(new_name)
        ):
            raise FileExistsError(f"can't move {name} to {new_name} in {self.path}")

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file; fail if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def new_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self.create(name)
        self._system.deleteOnExit(self._at(name))
        _TEMP_PATHS.append(f"{self.address(name)}/")
        return self.address(name)

    def remove_temporary(self) -> None:
        """Delete this folder immediately. It must be within one from :meth:`new_temporary`."""
        if not self.address().startswith(tuple(_TEMP_PATHS)):
            raise ValueError(f"{self.path} is no temporary folder of this application")
        self._system.delete(self._root, True)
