"""Trailing windows and look-ahead lookups over each station's time series.

The operators take one row per station and second, and bucket time into blocks. The size of a window partition
is then bounded by the block length, regardless of a station's number of pollers or the length of its history.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.clock import SECONDS_PER_HOUR, period_start


def trailing_sums(
    per_second_df: DataFrame, seconds: int, **sum_specs: str | tuple[str, int]
) -> DataFrame:
    """For each `name=column`, add the station's rolling sum over `(time_epoch - seconds, time_epoch]`.

    `name=(column, length)` sums over a shorter window in the same shuffle. A length must divide all longer ones.

    Blocks are as long as the window, so each window is a suffix of one block plus a prefix of the next. Two
    running sums compute both in linear time. Nothing is subtracted, so a very large value causes no rounding
    error once it has left the window.
    """
    windows = {
        name: (source, seconds) if isinstance(source, str) else source
        for name, source in sum_specs.items()
    }
    lengths = [
        seconds,
        *sorted({length for _, length in windows.values()} - {seconds}, reverse=True),
    ]
    if any(longer % shorter for longer, shorter in pairwise(lengths)):
        raise ValueError(
            f"each of the window lengths {lengths} must divide the one before it"
        )
    time, offset = F.col("time_epoch"), F.col("_age")
    block, *inner_blocks = (period_start(time, length) for length in lengths)
    # Shorter blocks nest within longer ones, so one sort in each direction covers all window lengths.
    asc_order = [*inner_blocks, time]
    desc_order = [*(-start for start in inner_blocks), time.desc(), offset]

    def running_sum(amount: Column, length: int, order: list[Column]) -> Column:
        depth = lengths.index(length)
        window = Window.partitionBy("station_id", "_block", *order[:depth]).orderBy(
            *order[depth:]
        )
        return F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, 0))

    # Replicate each row to its own block and the next, with one copy at its event time and one at each window expiry.
    # Sort while the rows are still narrow, before the window functions add a column per sum.
    expanded = (
        _shuffle_to_blocks(
            per_second_df, F.sequence(block, block + seconds, F.lit(seconds))
        )
        .withColumn("_age", F.explode(F.lit([0, *lengths])))
        .withColumn("time_epoch", F.try_add(time, offset))
        .filter(block.eqNullSafe(F.col("_block")))
        .sortWithinPartitions("station_id", "_block", *desc_order)
    )
    suffix_sums = (
        running_sum(F.when(offset == length, F.col(source)), length, desc_order).alias(
            f"_carried_{name}"
        )
        for name, (source, length) in windows.items()
    )
    window_sums = (
        (
            running_sum(F.col(source), length, asc_order)
            + F.zeroifnull(f"_carried_{name}")
        ).alias(name)
        for name, (source, length) in windows.items()
    )
    return (
        expanded.select("*", *suffix_sums)
        .filter(offset == 0)
        .select(*per_second_df.columns, *window_sums)
    )


def lookup_nearest_future(
    per_second_df: DataFrame, payload: Column, seconds: int, tolerance: int
) -> DataFrame:
    """For each `station_id` and `time_epoch`, return the station's payload nearest to `time_epoch + seconds`.

    `nearest` is null if no row is within `tolerance` seconds of the target time. Ties go to the earlier row.
    `seconds` must not be negative.
    """
    time = F.col("time_epoch")
    block_length = max(SECONDS_PER_HOUR, 2 * tolerance)
    # Each row's lookup runs in its own block. It is replicated to another block only if it could be a match there.
    blocks = [
        period_start(time - lead, block_length)
        for lead in (0, seconds - tolerance, seconds + tolerance)
    ]
    df = _shuffle_to_blocks(per_second_df, F.array_distinct(F.array(*blocks)))
    # Shuffle and sort before building the `offer` struct, because flat columns take less space.
    df = df.sortWithinPartitions("station_id", "_block", time)
    df = df.withColumn("offer", F.struct(time, payload.alias("payload")))
    block_window = Window.partitionBy("station_id", "_block").orderBy(time)
    target_window = block_window.rangeBetween(Window.unboundedPreceding, seconds)
    df = df.withColumn("next_offer", F.lead("offer").over(block_window)).withColumns(
        {
            "before": F.last("offer").over(target_window),
            "after": F.last("next_offer").over(target_window),
        }
    )
    target_time = time + seconds
    gap_before = target_time - F.col("before.time_epoch")
    gap_after = F.col("after.time_epoch") - target_time
    nearest = F.when(
        gap_before <= F.least(gap_after, F.lit(tolerance)), F.col("before.payload")
    ).when(gap_after <= tolerance, F.col("after.payload"))
    return df.filter(F.col("_block").eqNullSafe(blocks[0])).select(
        "station_id", time, nearest.alias("nearest")
    )


def join_per_second(
    points: DataFrame, per_second_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join per-station, per-second results back to the points.

    Both sides grow with the data, so this uses a sort-merge join. That also lets adaptive query execution (AQE)
    split a skewed timestamp, such as one produced by a poller with a stuck clock.
    """
    return points.join(per_second_df.hint("merge"), ["station_id", "time_epoch"], how)


def _shuffle_to_blocks(df: DataFrame, blocks: Column) -> DataFrame:
    """Explode the `blocks` array into `_block` and repartition by station and block.

    The session's partition count is set explicitly. Otherwise AQE would coalesce partitions by shuffle size, and
    these rows take far more space in a sort than in a shuffle.
    """
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn("_block", F.explode_outer(blocks)).repartition(
        num_partitions, "station_id", "_block"
    )
