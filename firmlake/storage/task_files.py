"""Direct file I/O from Python tasks, on any filesystem supported by Arrow."""

import posixpath
import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def open_file(uri: str) -> pa.NativeFile:
    """Open a Spark file URI for random-access reads."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


class StagedFiles:
    """Files staged in a folder under hidden temporary names until they are published.

    This prevents a failed or retried task from leaving a partial file at its final path.
    """

    def __init__(self, folder: str):
        self._system, self._root = _resolve_filesystem(folder)
        self._targets: dict[str, str] = {}

    def open(self, relative_path: str) -> pa.NativeFile:
        """Open a staged file for writing. If a path is reused, the later file overwrites it."""
        self._system.create_dir(self._root)
        temp_path = posixpath.join(self._root, f".{uuid.uuid4().hex}.draft")
        self._targets[temp_path] = posixpath.join(self._root, relative_path)
        return self._system.open_output_stream(temp_path, compression=None)

    def publish(self) -> None:
        """Move the staged files to their final paths."""
        for temp_path, target_path in self._targets.items():
            self._system.create_dir(posixpath.dirname(target_path))
            self._system.move(temp_path, target_path)

    def discard(self) -> None:
        """Delete the files staged by this instance."""
        for temp_path in self._targets:
            self._system.delete_file(temp_path)


@contextmanager
def new_file(folder: str, relative_path: str) -> Iterator[pa.NativeFile]:
    """Write a single file atomically."""
    staged_files = StagedFiles(folder)
    with staged_files.open(relative_path) as file:
        yield file
    staged_files.publish()


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark file URI to an Arrow filesystem and path."""
    scheme, _, location = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), location
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{location}")
