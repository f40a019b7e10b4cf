"""Exact order statistics for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.operators.joins import join_lookup
from airshed.operators.slices import RangeSlices
from airshed.sources.workspace import materialize

# Maximum points per station for an in-memory sort (under a megabyte per column).
MAX_POINTS_IN_MEMORY = 100_000


def unpivot_columns(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], name: str
) -> DataFrame:
    """Unpivot `columns` to long format, with the column name in `name` and its value, as a double, in `value`."""
    values = [F.expr(f"double({column}) AS {column}") for column in columns]
    return df.unpivot(list(keys), values, name, "value")


def rank_values(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `last_rank`, the value's highest rank within its key, and `total` to (`value`, `count`) rows.

    `counts` is read several times, so it should be materialized or cheap to compute.
    """
    return RangeSlices(counts, keys, ["value"]).running_total(
        counts, F.col("count"), "last_rank"
    )


def lower_median(counts: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Compute the median per key from (`value`, `count`) rows, taking the lower of two middle values."""
    median_rank = F.expr("(total + 1) DIV 2")
    last_rank = F.col("last_rank")
    is_median = (last_rank - F.col("count") < median_rank) & (median_rank <= last_rank)
    return (
        rank_values(counts, keys)
        .filter(is_median)
        .select(*keys, F.col("value").alias(name))
    )


def median_and_mad(
    points: DataFrame, stations: DataFrame, columns: Sequence[str], name: str
) -> DataFrame:
    """Compute the lower `median_value` and lower median absolute deviation `mad` per station and column.

    Both inputs should be materialized. `stations` lists the stations to include, each with its `points` count.
    """
    points = join_lookup(
        points, stations.select("station_id", "points"), ["station_id"], ["file_id"]
    )
    is_large = F.col("points") > MAX_POINTS_IN_MEMORY
    result = _median_and_mad_by_sorting(points.filter(~is_large), columns, name)
    if stations.filter(is_large).isEmpty():
        return result
    return result.unionByName(
        _median_and_mad_by_ranking(points.filter(is_large), columns, name)
    )


def _median_and_mad_by_sorting(
    points: DataFrame, columns: Sequence[str], name: str
) -> DataFrame:
    value_arrays = points.groupBy("station_id").agg(
        *(F.collect_list(column).alias(column) for column in columns)
    )
    median_index = "int((size(series) - 1) DIV 2)"
    return (
        value_arrays.unpivot("station_id", list(columns), name, "series")
        .selectExpr(
            "*", f"explode(array(sort_array(series)[{median_index}])) AS median_value"
        )
        .selectExpr(
            "*",
            f"sort_array(transform(series, value -> abs(value - median_value)))[{median_index}] AS mad",
        )
        .drop("series")
    )


def _median_and_mad_by_ranking(
    points: DataFrame, columns: Sequence[str], name: str
) -> DataFrame:
    keys = ["station_id", name]
    counts = materialize(
        unpivot_columns(points, ["station_id"], columns, name)
        .groupBy(*keys, "value")
        .count()
    )
    medians = materialize(lower_median(counts, keys, "median_value"))
    deviations = join_lookup(counts, medians, keys, ["value"]).withColumn(
        "value", F.expr("abs(value - median_value)")
    )
    return lower_median(deviations, [*keys, "median_value"], "mad")
