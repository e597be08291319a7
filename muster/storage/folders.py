"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import os
from pathlib import Path
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def has(self, name: str) -> bool:
        """Return whether the relative path ``name`` exists."""
        return self._files.exists(self._child(name))

    def read_text(self, name: str) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str = "") -> bool:
        """Atomically create a small file if it does not already exist.

        Returns True for exactly one of several concurrent callers. This relies on hard links for
        local and mounted directories, and on a non-overwriting rename on other file systems.
        """
        temp_name = f"_draft-{uuid4().hex}"
        if self._files.getUri().getScheme() == "file":
            local_dir = Path(self._files.makeQualified(self._path).toUri().getPath())
            return _create_by_link(local_dir / temp_name, local_dir / name, text)
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._files.mkdirs(self._child(name).getParent())
        try:
            self.rename(temp_name, name)
        except OSError:
            self._files.delete(self._child(temp_name), False)
            if not self.has(name):
                raise
            return False
        return True

    def make(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._path)

    def shares_storage_with(self, other: Folder) -> bool:
        """Return whether both directories are on the same file system, as ``move`` requires."""
        return self._files.getUri().equals(other._files.getUri())

    def holds(self, other: Folder) -> bool:
        """Return whether ``other`` is this directory or a descendant, comparing qualified paths."""
        return other._full_name().startswith(self._full_name())

    def rename(self, old_name: str, new_name: str) -> None:
        """Rename an entry, raising ``OSError`` if the new name already exists."""
        if self.has(new_name) or not self._files.rename(
            self._child(old_name), self._child(new_name)
        ):
            raise OSError(f"could not create {self._child(new_name).toString()}")

    def move(self, name: str, target: Folder) -> None:
        """Move an entry to ``target`` on the same file system, creating the directory if needed."""
        target.make()
        if target.has(name) or not self._files.rename(
            self._child(name), target._child(name)
        ):
            raise OSError(f"could not create {target._child(name).toString()}")

    def _full_name(self) -> str:
        return self._files.makeQualified(self._path).toString().rstrip("/") + "/"

    def _child(self, name: str):
        return self._path.suffix(f"/{name}")


class TemporaryFolder(Folder):
    """A new, randomly named directory under ``parent``. No other directories are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/muster-{uuid4().hex}"
        super().__init__(spark, self.path)
        self.make()

    def remove(self) -> None:
        """Recursively delete the directory that this instance created."""
        self._files.delete(self._path, True)


def _create_by_link(temp_path: Path, target: Path, text: str) -> bool:
    """Create ``target`` with a hard link, which fails if it exists; a rename would overwrite it."""
    target.parent.mkdir(parents=True, exist_ok=True)
    temp_path.write_bytes(text.encode())
    try:
        os.link(temp_path, target)
    except FileExistsError:
        return False
    finally:
        temp_path.unlink()
    return True
