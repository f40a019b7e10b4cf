"""Process a backlog in landing order, even though its files are read out of order in bounded micro-batches."""

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airshed.functions.clock import SECONDS_PER_DAY
from airshed.sources.folders import create_file_stream_reader
from airshed.streaming.runner import (
    append_to_table,
    cached,
    for_each_batch,
    run_periodically,
)

# Each step accumulates whole days until it reaches this row count.
ROWS_PER_STEP = 50_000_000


def for_each_ordered_batch(
    df: DataFrame,
    landed_at: Column,
    output_path: str,
    drain: bool,
    write_batch: Callable[[DataFrame, str], object],
) -> StreamingQuery:
    """Like `for_each_batch`, but call `write_batch` in steps ordered by the day of `landed_at`.

    Each refresh first appends all new rows to a staging table partitioned by day, then processes the newly staged
    rows a few days at a time. Every micro-batch and step is committed on completion, so an interruption loses
    little work. `write_batch` must be idempotent, skipping any load ID that it has already written.
    """
    spark = df.sparkSession
    staging_path = f"{output_path}/spool"
    dated_df = df.withColumn(
        "landing_day", F.floor(F.unix_seconds(landed_at) / SECONDS_PER_DAY)
    )

    def process_backlog(backlog: DataFrame, load_id: str) -> bool:
        with cached(backlog):
            for start_day, end_day in _iter_day_ranges(
                sorted(backlog.groupBy("landing_day").count().collect())
            ):
                write_batch(
                    backlog.filter(
                        F.col("landing_day").between(start_day, end_day)
                    ).drop("landing_day"),
                    f"{load_id}-{start_day}",
                )
        return True

    def refresh() -> None:
        append_to_table(
            dated_df, staging_path, drain=True, partition_by=["landing_day"]
        ).awaitTermination()
        staged_df = (
            create_file_stream_reader(spark, at_once=True)
            .schema(dated_df.schema)
            .parquet(staging_path)
        )
        for_each_batch(staged_df, output_path, True, process_backlog).awaitTermination()

    return run_periodically(spark, drain, refresh)


def _iter_day_ranges(daily_counts: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Yield the inclusive (start day, end day) range of each step from sorted (day, row count) pairs."""
    start_day, total_rows = None, 0
    for day, count in daily_counts:
        start_day = day if start_day is None else start_day
        total_rows = total_rows + count
        if total_rows >= ROWS_PER_STEP or day == daily_counts[-1][0]:
            yield start_day, day
            start_day, total_rows = None, 0
