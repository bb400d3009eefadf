"""File operations missing from the DataFrame API, for any file system that Spark supports."""

from __future__ import annotations

import uuid
from itertools import permutations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Storage:
    """A wrapper around the Hadoop file system for ``path``, using the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified form of ``path``, including its scheme."""
        return self._files.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._path(directory))
        )

    def has_only_subfolders(self, directory: str) -> bool:
        """Return whether ``directory`` has subdirectories but no files, ignoring entries Spark treats as hidden."""
        has_subdirs = False
        for entry in (
            self._files.listStatus(self._path(directory))
            if self.exists(directory)
            else ()
        ):
            if not entry.getPath().getName().startswith(("_", ".")):
                if entry.isFile():
                    return False
                has_subdirs = True
        return has_subdirs

    def touch(self, path: str) -> None:
        """Create an empty marker file and any missing parent directories."""
        self._files.create(self._path(path), True).close()

    def make_folder(self, directory: str) -> None:
        self._files.mkdirs(self._path(directory))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. Raise ``OSError`` when Hadoop's return value signals failure."""
        if not self._files.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def new_folder(self, parent_dir: str, prefix: str) -> ManagedFolder:
        """Create a uniquely named directory under ``parent_dir``."""
        path = f"{parent_dir}/{prefix}-{uuid.uuid4().hex}"
        self.make_folder(path)
        return ManagedFolder(path, self._files, self._path(path))


class ManagedFolder:
    """A directory created by this process. The library never deletes anything else."""

    def __init__(self, path: str, files: JavaObject, location: JavaObject):
        self.path = path
        self._files = files
        self._location = location

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._files.delete(self._location, True)

    def remove_on_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._files.deleteOnExit(self._location)


def require_disjoint_paths(spark: SparkSession, *paths: str) -> None:
    """Raise if any two paths are equal or nested, since overwriting one would corrupt both."""
    qualified_paths = [
        Storage(spark, path).qualified(path).rstrip("/") + "/" for path in paths
    ]
    for inner, outer in permutations(qualified_paths, 2):
        if inner.startswith(outer):
            raise ValueError(f"{inner} and {outer} must not overlap")
