"""Joins that choose a strategy without relying on Spark's size estimate.

That estimate is based on compressed bytes, and ID columns compress so well that Spark would broadcast
millions of rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.operators.slices import RangeSlices

# Maximum row count for broadcasting a narrow lookup table.
MAX_BROADCAST_ROWS = 1_000_000


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    range_cols: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join a narrow lookup table with one row per key to a DataFrame whose join keys may be heavily skewed.

    The lookup should be cheap to count, and is broadcast if it is small. Otherwise hot keys are range-partitioned
    by `range_cols`, with boundaries sampled from `like` (`df` by default). See `RangeSlices`.
    """
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(lookup), list(keys), how)
    return RangeSlices(df if like is None else like, keys, range_cols).join(
        df, lookup, how
    )


def anti_join(df: DataFrame, known: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys are not in `known`, which may be any size and contain duplicate keys."""
    return df.join(known.select(*keys).distinct().hint("merge"), list(keys), "anti")
