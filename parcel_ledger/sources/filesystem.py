"""Metadata operations on any file system available through the cluster's Hadoop configuration."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

from py4j.java_gateway import JavaObject, JVMView
from pyspark.sql import SparkSession

from parcel_ledger.errors import MissingInputError

PATHS_PER_PAGE = 100_000


class FileSystem:
    """Hadoop wrapper for listing, checking and creating paths. Spark tasks handle file contents."""

    def __init__(self, spark: SparkSession) -> None:
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _resolve(self, path: str) -> tuple[JavaObject, JavaObject]:
        hadoop_path = self._path_class(str(path))
        fs = hadoop_path.getFileSystem(self._conf)
        if fs.getUri().getScheme() == "file":
            # Hadoop's checksummed local file system cannot handle colons in file names.
            fs = fs.getRawFileSystem()
        return fs, hadoop_path

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at the path."""
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        """Return whether the path is an existing folder."""
        fs, hadoop_path = self._resolve(path)
        return fs.isDirectory(hadoop_path)

    def size(self, path: str) -> int:
        """Return the size in bytes of a file or folder tree, or 0 if the path does not exist."""
        fs, hadoop_path = self._resolve(path)
        return (
            fs.getContentSummary(hadoop_path).getLength()
            if fs.exists(hadoop_path)
            else 0
        )

    def require(self, path: str) -> str:
        """Return the fully qualified path as Spark reports it. Raises if it does not exist."""
        fs, hadoop_path = self._resolve(path)
        if not fs.exists(hadoop_path):
            raise MissingInputError(f"There is no file or folder at {path}")
        return fs.makeQualified(hadoop_path).toString()

    def children(self, folder: str, pattern: str) -> Listing:
        """List the folder's entries whose names match a glob pattern."""
        fs, hadoop_path = self._resolve(folder)
        name_filter = getattr(self._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
        return Listing(self._jvm, fs.listStatus(hadoop_path, name_filter))

    def glob(self, folder: str, pattern: str) -> list[str]:
        """Return the qualified paths under the folder that match a glob pattern of any depth."""
        fs, hadoop_path = self._resolve(f"{escape_glob(folder)}/{pattern}")
        return list(
            chain.from_iterable(Listing(self._jvm, fs.globStatus(hadoop_path)).pages())
        )

    def make_folder(self, path: str) -> None:
        """Create a folder and its parents if they do not exist."""
        fs, hadoop_path = self._resolve(path)
        if not fs.mkdirs(hadoop_path):
            raise OSError(f"Could not create {path}")

    def temporary_folder(self, parent: str, name: str) -> TemporaryFolder:
        """Create a new folder that is deleted when the application exits."""
        fs, hadoop_path = self._resolve(f"{parent}/{name}")
        if fs.exists(hadoop_path):
            raise FileExistsError(hadoop_path.toString())
        self.make_folder(hadoop_path.toString())
        fs.deleteOnExit(hadoop_path)
        return TemporaryFolder(fs, fs.makeQualified(hadoop_path))


class Listing:
    """A file listing whose entries stay in the JVM, as they do in Spark's own file index."""

    def __init__(self, jvm: JVMView, statuses: JavaObject | None) -> None:
        self._jvm = jvm
        self._statuses = statuses

    def __len__(self) -> int:
        return len(self._statuses or ())

    def pages(self) -> Iterator[list[str]]:
        """Yield qualified paths in pages of bounded size, each fetched from the JVM in bulk."""
        if count := len(self):
            paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
                self._statuses
            )
            paths = getattr(
                self._jvm, "scala.collection.immutable.ArraySeq"
            ).unsafeWrapArray(paths)
            for start in range(0, count, PATHS_PER_PAGE):
                yield paths.slice(start, start + PATHS_PER_PAGE).mkString("\0").split(
                    "\0"
                )


class TemporaryFolder:
    """A folder created by this run. This is the only kind of path that the library deletes."""

    def __init__(self, fs: JavaObject, target: JavaObject) -> None:
        self._system = fs
        self._target = target
        self.path: str = target.toString()

    def remove(self) -> None:
        """Delete the folder now instead of at application exit."""
        self._system.delete(self._target, True)


def escape_glob(path: str) -> str:
    """Escape a literal path for Spark's readers, which treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
