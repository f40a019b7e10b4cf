"""Store intermediate results in the cluster's shared folder so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from airshed.sources.folders import HadoopPath

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"

_scratch_folder: ContextVar[HadoopPath | None] = ContextVar(
    "scratch_folder", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_CONFIG_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="airshed-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared folder. Outside `scratch_in`, its data is kept until the application exits."""
    parent = _scratch_folder.get() or HadoopPath(spark, get_shared_folder(spark))
    return f"{parent.make_temporary_folder('airshed').path}/{name}"


@contextmanager
def scratch_in(folder: HadoopPath) -> Iterator[None]:
    """Create the current thread's scratch paths under `folder` for the duration of the block."""
    token = _scratch_folder.set(folder)
    try:
        yield
    finally:
        _scratch_folder.reset(token)


def materialize(df: DataFrame, **options: str) -> DataFrame:
    """Compute `df` once and truncate its lineage. `options` are passed to the Parquet writer.

    Unlike `checkpoint()`, Parquet allows column pruning in downstream steps, and a count only needs to read
    the file footers.
    """
    path = scratch_path(df.sparkSession, "rows")
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Checkpoint `df`. Use instead of `materialize` when partitioning and row order must be preserved."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(df.sparkSession))
    return df.checkpoint()
