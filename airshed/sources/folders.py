"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

from __future__ import annotations

import bisect
import datetime
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

# Spark's readers skip names that start with an underscore or a dot.
STAGING_DIR = "_staging"
_HIDDEN_PREFIXES = ("_", ".")

_BATCH_BYTES_PER_CORE = 256 << 20


def create_file_stream_reader(
    spark: SparkSession, at_once: bool = False
) -> DataStreamReader:
    """Create a file stream reader that processes a backlog in bounded micro-batches, or in one if `at_once` is set.

    By default Spark ignores files over a week older than the newest one, so `maxFileAge` is raised to include them.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return reader if at_once else reader.option("maxBytesPerTrigger", batch_bytes)


def list_input_files(df: DataFrame) -> DataFrame:
    """Return `df.inputFiles()` as a single-column DataFrame. The paths stay in the JVM, which already holds them."""
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    paths = jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles()).toList()
    java_dataset = spark._jsparkSession.createDataset(
        paths, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(java_dataset.toDF(), spark)


class HadoopPath:
    """A file or directory path, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def absolute_path(self) -> str:
        """Return the absolute path, without scheme or host."""
        return self._system.makeQualified(self._path).toUri().getPath()

    def has_match(self, pattern: str) -> bool:
        """Return whether any path under this directory matches a glob pattern."""
        return bool(
            self._system.globStatus(self._hadoop.Path(f"{self.path}/{pattern}"))
        )

    def size(self) -> int:
        """Return the total size in bytes of this file or directory tree."""
        return self._system.getContentSummary(self._path).getLength()

    def modified_at(self) -> datetime.datetime:
        mtime_ms = self._system.getFileStatus(self._path).getModificationTime()
        return datetime.datetime.fromtimestamp(mtime_ms / 1000, datetime.UTC)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        paths = self._hadoop.FileUtil.stat2Paths(self._system.listStatus(self._path))
        # Concatenate in the JVM, since one Py4J call per entry is slow for a large directory.
        listing = self.spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        names = (path.rpartition("/")[2] for path in listing.splitlines())
        return sorted(name for name in names if not name.startswith(_HIDDEN_PREFIXES))

    def is_empty(self) -> bool:
        """Return whether this path has no visible entries. Unlike `names`, this stops at the first one found."""
        if self.exists():
            entries = self._system.listStatusIterator(self._path)
            while entries.hasNext():
                if not entries.next().getPath().getName().startswith(_HIDDEN_PREFIXES):
                    return False
        return True

    def count_numbered(self, name_fn: Callable[[int], str]) -> int:
        """Count entries numbered consecutively from 1, using binary search instead of a directory listing."""
        upper_bound = 1
        while (self / name_fn(upper_bound)).exists():
            upper_bound *= 2
        numbers = range(1, upper_bound)
        return bisect.bisect(
            numbers,
            False,
            upper_bound // 2,
            key=lambda number: not (self / name_fn(number)).exists(),
        )

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def make_temporary_folder(self, prefix: str) -> HadoopPath:
        """Create a temporary subdirectory that is deleted when the application exits."""
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        temp_dir.make_folder()
        self._system.deleteOnExit(temp_dir._path)
        return temp_dir

    @contextmanager
    def passing_folder(self, prefix: str) -> Iterator[HadoopPath]:
        """Yield a temporary subdirectory that is deleted when the `with` block exits."""
        temp_dir = self.make_temporary_folder(prefix)
        try:
            yield temp_dir
        finally:
            self._system.delete(temp_dir._path, True)

    def rename(self, target: HadoopPath) -> None:
        """Move to `target`, which must not exist."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"cannot rename {self.path} to {target.path}")

    def publish(self, name: str, write_fn: Callable[[str], None]) -> bool:
        """Atomically create the subdirectory `name` unless it exists. Return whether it was created.

        `write_fn` writes to a hidden staging directory, which is then renamed. Readers never see partial
        output from a failed job, and reruns are idempotent because they skip output that is already published.
        """
        target = self / name
        if target.exists():
            return False
        staging_path = self / f"{STAGING_DIR}/{uuid.uuid4().hex}"
        write_fn(staging_path.path)
        staging_path.rename(target)
        return True
