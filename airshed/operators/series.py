"""Deduplicate and select rows from each station's time series.

All operators reduce rows before the shuffle, so a heavily skewed station or group of duplicates costs no
more than any other.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.validity import is_plausible
from airshed.operators.joins import join_lookup
from airshed.schema import READING, ROW_KEY, TIME_ORDER

RECENT_POINTS = 10

# Sort order that determines a station's newest file.
LANDING_ORDER = ("modified_at", "file_name", "file_id")


def distinct_rows(history: DataFrame) -> DataFrame:
    """Drop the duplicate history rows left by repeated collector runs."""
    return history.dropDuplicates(list(ROW_KEY))


def history_points(history: DataFrame) -> DataFrame:
    """Return the *point* of each file in the history: its row with the lowest `air_pos`."""
    return first_row_per_file(history, ["station_id", *READING])


def plausible_points(history: DataFrame) -> DataFrame:
    """Return the points valid for statistics and training. A later row never replaces an implausible point."""
    # Validate first so that only one flag is shuffled instead of feature columns the job does not use.
    flagged = history.withColumn("is_plausible", is_plausible())
    points = first_row_per_file(flagged, ["station_id", *READING, "is_plausible"])
    return points.filter("is_plausible").drop("is_plausible")


def first_row_per_file(
    rows: DataFrame, columns: Sequence[str], file_id: str = "file_id"
) -> DataFrame:
    """Return `columns` from the row with the lowest `air_pos` in each file."""
    # One `min_by` per column, unlike one over a struct, allows a hash aggregate and column pruning. Tied rows
    # are duplicates, so the columns cannot come from different readings.
    return rows.groupBy(file_id).agg(
        *(F.expr(f"min_by({name}, air_pos) AS {name}") for name in columns)
    )


def latest(
    rows: DataFrame,
    keys: Sequence[str] = ("station_id",),
    order: Sequence[str] = TIME_ORDER,
) -> DataFrame:
    """Return the last row per key by `order`; by default, each station's latest point."""
    value_cols = [name for name in rows.columns if name not in keys]
    latest_row = F.max_by(F.struct(*value_cols), F.struct(*order))
    return rows.groupBy(*keys).agg(latest_row.alias("last")).select(*keys, "last.*")


def newest_files(files: DataFrame) -> DataFrame:
    """Return each station's most recently landed file, regardless of poll time."""
    return latest(files, order=LANDING_ORDER)


def join_file_content(selected_files: DataFrame, files: DataFrame) -> DataFrame:
    """Fetch the full rows of `files` that were selected by metadata alone, so file content is never sorted.

    `selected_files` should be materialized or cached.
    """
    return join_lookup(
        files, selected_files.select("file_id"), ["file_id"], ["station_id"], "semi"
    )


def recent(points: DataFrame, count: int = RECENT_POINTS) -> DataFrame:
    """Return each station's last `count` points, with `row_no` starting at 1 for the oldest of them."""
    # Spark also applies a `row_number` limit before the shuffle, so a task sends at most `count` rows per station.
    station_window = Window.partitionBy("station_id")
    recency_rank = F.row_number().over(station_window.orderBy(*map(F.desc, TIME_ORDER)))
    recent_points = points.withColumn("row_no", recency_rank).filter(
        F.col("row_no") <= count
    )
    return recent_points.withColumn(
        "row_no", F.max("row_no").over(station_window) + 1 - F.col("row_no")
    )
