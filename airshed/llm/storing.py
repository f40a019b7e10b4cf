"""Helpers for materializing intermediate results and building join keys back to the source documents."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.sources.folders import HadoopPath
from airshed.sources.workspace import materialize, scratch_in, get_shared_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared folder and let Spark clean up its shuffle files, which are no longer needed."""
    conf = df.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP_CONF) == "true":
        return materialize(df, compression="zstd")
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, compression="zstd")
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, "false")


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the DataFrame returned by `compute`, then delete the intermediate results it wrote."""
    with passing(spark, compute) as df:
        return store(df)


@contextmanager
def passing[T](spark: SparkSession, compute: Callable[[], T]) -> Iterator[T]:
    """Run `compute` with a temporary scratch directory and yield its result. The directory is deleted on exit."""
    with HadoopPath(spark, get_shared_folder(spark)).passing_folder(
        "airshed"
    ) as scratch_dir:
        with scratch_in(scratch_dir):
            result = compute()
        yield result


def materialize_with_row_ids(df: DataFrame, id_column: str) -> DataFrame:
    """Materialize `df` with a unique row id that distinguishes duplicate rows and is stable across task retries."""
    return store(df.withColumn(id_column, F.monotonically_increasing_id()))


def content_key(*columns: str) -> Column:
    """Return a non-null 128-bit hash of `columns`, safe to use as a join key even when ids are null or reused."""
    column_hashes = (
        F.coalesce(F.md5(F.col(name).cast("string")), F.lit("null")) for name in columns
    )
    return F.unhex(F.md5(F.concat(*column_hashes)))
