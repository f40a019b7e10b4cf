"""Partition a corpus into shards of near-equal byte size using a k-d tree over its metadata.

Each shard covers a bounding box in the metadata space, so a reader filtering on one language or length range can
skip most shards. The tree is built level by level on narrow rows, and no task ever holds an entire node.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from airshed.llm.storing import store, materialize_with_row_ids
from airshed.operators.joins import join_lookup
from airshed.operators.slices import RangeSlices


def assign_shards(
    df: DataFrame,
    size: Column,
    dimensions: Sequence[Column],
    shards: int | None = None,
    target_bytes: int | None = None,
) -> DataFrame:
    """Add a zero-based `shard` and a contiguous zero-based `slot` within it. Pass either `shards` or `target_bytes`.

    A node that spans several shards is split along its widest dimension, relative to the whole corpus. The split
    point is the exact median weighted by `size`, shifted proportionally when the number of shards is odd. It targets
    the shard's global byte offset, so errors do not accumulate: a shard differs from the target size by at most the
    size of the largest row.

    Numeric dimensions are ordered by value, with null and non-finite values lowest, and other dimensions by hash.
    Ties are broken by the other dimensions and then by row id, so a hot source or many duplicates spread over several
    shards. Sizes that are null or below 1 count as 1. All rows and columns are preserved; with too few rows, some
    shards stay empty.
    """
    if (
        (shards is None) == (target_bytes is None)
        or (shards or target_bytes or 0) < 1
        or not dimensions
    ):
        raise ValueError(
            "give at least one dimension, and either shards or target_bytes as a positive number"
        )
    axes = [f"axis_{index}" for index in range(len(dimensions))]
    replaced_cols = [name for name in df.columns if name.lower() in ("shard", "slot")]
    records = df.select(
        (
            F.struct("*").dropFields(*replaced_cols) if replaced_cols else F.struct("*")
        ).alias("original"),
        F.lit(0).alias("shard"),
        F.greatest(size.cast("bigint"), F.lit(1)).alias("weight"),
        *(
            _dimension_value(df, dimension).alias(axis)
            for dimension, axis in zip(dimensions, axes)
        ),
    )
    records = materialize_with_row_ids(records, "row")
    total_bytes, *extents = records.agg(
        F.zeroifnull(F.sum("weight")), *(F.array(F.min(a), F.max(a)) for a in axes)
    ).first()
    shards = shards or max(1, -(-total_bytes // target_bytes))

    # A node is identified by its first shard and spans `leaves` shards. `start` is a row's global byte offset.
    points = records.select(
        "row",
        "shard",
        "weight",
        *(_min_max_scale(axis, *extent) for axis, extent in zip(axes, extents)),
    )
    points = points.withColumns(
        {"leaves": F.lit(shards), "start": F.lit(0).cast("bigint")}
    )
    for _ in range((shards - 1).bit_length()):
        points = store(_split_oversized_nodes(points, axes, total_bytes / shards))

    points = points.select("row", "shard", F.xxhash64(*axes).alias("turn"))
    slots = RangeSlices(points, ["shard"], ["turn", "row"]).running_total(
        points, F.lit(1), "slot"
    )
    assigned = records.select("original", "row").join(slots.hint("merge"), "row")
    return assigned.select("original.*", "shard", (F.col("slot") - 1).alias("slot"))


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write each shard as a Parquet partition `shard=N`, sorted by slot. `path` must not already exist."""
    assigned.repartition("shard").sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)


def _dimension_value(df: DataFrame, dimension: Column) -> Column:
    if not isinstance(df.select(dimension).schema[0].dataType, NumericType):
        return F.xxhash64(dimension).cast("double")
    value = dimension.cast("double")
    return F.when(F.abs(value) < float("inf"), value)


def _min_max_scale(axis: str, low: float | None, high: float | None) -> Column:
    """Scale an axis to [0, 1]. Values are halved first to avoid overflow on very wide ranges."""
    scaled = (
        F.lit(0.0)
        if low == high
        else (F.col(axis) / 2 - low / 2) / (high / 2 - low / 2)
    )
    return F.zeroifnull(scaled).alias(axis)


def _split_oversized_nodes(
    points: DataFrame, axes: list[str], bytes_per_shard: float
) -> DataFrame:
    """Split every node that spans more than one shard. A row goes to the child containing its byte midpoint."""
    widths = F.array(*(F.max(axis) - F.min(axis) for axis in axes))
    widest_axis = F.array_position(widths, F.array_max(widths)).cast("int")
    nodes = store(
        points.groupBy("shard").agg(
            widest_axis.alias("widest"), F.min("start").alias("before")
        )
    )
    ordered_points = join_lookup(points, nodes, ["shard"], ["row"]).withColumns(
        {
            "position": F.element_at(F.array(*axes), F.col("widest")),
            "turn": F.xxhash64(*axes),
        }
    )
    ordered_points = RangeSlices(
        ordered_points, ["shard"], ["position", "turn", "row"]
    ).running_total(ordered_points, F.col("weight"), "reached")
    left_leaves = F.expr("int(leaves DIV 2)")
    midpoint = F.col("before") + F.col("reached") - F.col("weight") / 2
    goes_left = (left_leaves > 0) & (
        midpoint <= (F.col("shard") + left_leaves) * bytes_per_shard
    )
    return ordered_points.select(
        "row",
        "weight",
        *axes,
        (F.col("shard") + F.when(goes_left, 0).otherwise(left_leaves)).alias("shard"),
        F.when(goes_left, left_leaves)
        .otherwise(F.col("leaves") - left_leaves)
        .alias("leaves"),
        (F.col("before") + F.col("reached") - F.col("weight")).alias("start"),
    )
