"""Helpers for running streaming queries with exactly-once semantics across restarts.

Each job's checkpoint is stored in a hidden folder inside its output, so the two stay together and restarting with
the same output path resumes the job. With `drain`, a job processes all available data and exits; otherwise it
checks for new files every ten seconds until stopped.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from airshed.sources.workspace import scratch_path

REFRESH_SECONDS = 10

_ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def append_to_table(
    rows: DataFrame,
    path: str,
    drain: bool,
    partition_by: Sequence[str] = (),
    every_seconds: int = REFRESH_SECONDS,
) -> StreamingQuery:
    """Append a stream to a Parquet table, exactly once."""
    writer = (
        rows.writeStream.format("parquet")
        .option("path", path)
        .partitionBy(*partition_by)
    )
    return _start_query(writer, path, drain, every_seconds)


def for_each_batch(
    rows: DataFrame,
    output_path: str,
    drain: bool,
    write_batch: Callable[[DataFrame, str], bool],
    every_seconds: int = REFRESH_SECONDS,
) -> StreamingQuery:
    """Call `write_batch` on each micro-batch of new or updated rows, with a load ID that is stable across replays.

    `write_batch` must skip any load ID that it has already written, and return whether it consumed the rows.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not write_batch(batch_df, f"batch-{batch_id}"):
            # Force evaluation: Spark only commits aggregation state when the batch is computed.
            batch_df.write.format("noop").mode("append").save()

    return _start_query(
        rows.writeStream.outputMode("update").foreachBatch(process_batch),
        output_path,
        drain,
        every_seconds,
    )


def run_periodically(
    spark: SparkSession,
    drain: bool,
    callback: Callable[[], None],
    every_seconds: int = REFRESH_SECONDS,
) -> StreamingQuery:
    """Run `callback` on every trigger, or once with `drain`, as a streaming query that can be awaited and stopped."""
    ticks = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    writer = ticks.writeStream.foreachBatch(lambda *_: callback())
    return _start_query(writer, scratch_path(spark, "ticks"), drain, every_seconds)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse within a micro-batch. Spark recomputes the cached partitions of a lost executor."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB instead of on-heap state for queries started in this block. Session settings take precedence."""
    unset_keys = [
        key for key in _ROCKSDB_STATE_STORE_CONFIG if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_STATE_STORE_CONFIG[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def batch_time() -> Column:
    """Return the micro-batch timestamp, which is constant within a batch, stable on replay and unique per batch."""
    return F.current_timestamp()


def first_seen_in_this_batch(arrived_at: Column) -> Column:
    """Check whether all of a group's non-null `arrived_at` values equal the current `batch_time`.

    This lets an aggregation emit each group exactly once. Unlike a streaming `dropDuplicates` or join, an
    aggregation combines duplicates before the shuffle, so a hot key does not overload a single task.
    """
    return (F.min(arrived_at) == batch_time()) & (F.max(arrived_at) == batch_time())


def _start_query(
    writer: DataStreamWriter, output_path: str, drain: bool, every_seconds: int
) -> StreamingQuery:
    trigger = (
        {"availableNow": True}
        if drain
        else {"processingTime": f"{every_seconds} seconds"}
    )
    return (
        writer.option("checkpointLocation", f"{output_path}/_checkpoint")
        .trigger(**trigger)
        .start()
    )
