"""Raise an alert when a station's air quality becomes Poor or worse, and clear it on recovery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airshed.functions.aqi import is_valid_aqi, is_poor
from airshed.operators.envelopes import extract_points
from airshed.operators.series import latest
from airshed.operators.slices import RangeSlices
from airshed.schema import INT, LONG, STRING, make_struct, extend_struct
from airshed.sources.tables import (
    UpsertTable,
    append_once,
    create_empty_df,
    read_parquet,
)
from airshed.sources.workspace import materialize
from airshed.streaming.ordering import for_each_ordered_batch
from airshed.streaming.runner import cached

_LATEST_POINTS_SCHEMA = make_struct(
    file_id=LONG, station_id=LONG, time_epoch=LONG, aqi=INT
)
ALERTS_SCHEMA = extend_struct(_LATEST_POINTS_SCHEMA, event=STRING)

_ARRIVAL_ORDER = ("in_batch", "landed", "file_id")


def read_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Read all alert transitions, each with its triggering point and an `event` of `raised` or `cleared`."""
    return read_parquet(spark, f"{folder}/alerts", ALERTS_SCHEMA)


def track_alerts(files: DataFrame, folder: str, drain: bool = False) -> StreamingQuery:
    """Append each station's alert transitions exactly once, ignoring points no newer than an earlier arrival.

    The state is the latest point per station. It is stored in a table because Spark's keyed state would make
    a single task sort all of a high-volume station's points in a micro-batch.
    """
    state_table = UpsertTable(
        files.sparkSession, f"{folder}/newest_points", _LATEST_POINTS_SCHEMA, latest
    )

    def write_batch(batch_df: DataFrame, load_id: str) -> bool:
        with cached(
            _get_new_points_with_status(batch_df, state_table.read())
        ) as new_points:
            # Write alerts first, so that a failure between the two writes replays from the same state.
            append_once(
                _detect_alert_transitions(new_points), f"{folder}/alerts", load_id
            )
            return state_table.upsert(new_points, load_id)

    return for_each_ordered_batch(
        _extract_arrivals(files),
        F.timestamp_micros("landed"),
        folder,
        drain,
        write_batch,
    )


def compute_alerts(files: DataFrame) -> DataFrame:
    """Compute in batch mode the alerts that `track_alerts` would append for a static set of files."""
    return _detect_alert_transitions(
        _get_new_points_with_status(
            materialize(_extract_arrivals(files)),
            create_empty_df(files.sparkSession, _LATEST_POINTS_SCHEMA),
        )
    )


def _extract_arrivals(files: DataFrame) -> DataFrame:
    points = extract_points(files).filter(is_valid_aqi(F.col("aqi")))
    return points.select(
        *_LATEST_POINTS_SCHEMA.names, F.unix_micros("modified_at").alias("landed")
    )


def _detect_alert_transitions(new_points: DataFrame) -> DataFrame:
    event = F.when(F.col("is_poor"), "raised").otherwise("cleared")
    return new_points.filter("is_poor != was_poor").select(
        *_LATEST_POINTS_SCHEMA.names, event.alias("event")
    )


def _get_new_points_with_status(arrivals: DataFrame, state_df: DataFrame) -> DataFrame:
    """Return points newer than all earlier arrivals from their station, with `is_poor` and `was_poor` flags."""
    arrivals = arrivals.withColumn("in_batch", F.lit(1))
    state_df = state_df.join(
        arrivals.select("station_id").distinct(), "station_id", "semi"
    )
    points = arrivals.unionByName(
        state_df.withColumns({"in_batch": F.lit(0), "landed": F.lit(0)})
    )
    # Break event-time ties in favor of the earliest arrival, since later ones are ignored.
    ranking_key = F.struct("time_epoch", *map(F.bitwise_not, _ARRIVAL_ORDER), "aqi")
    points = RangeSlices(arrivals, ["station_id"], _ARRIVAL_ORDER).greatest_before(
        points, ranking_key, "before"
    )
    is_newer = F.col("before").isNull() | (
        F.col("time_epoch") > F.col("before.time_epoch")
    )
    return points.filter((F.col("in_batch") == 1) & is_newer).select(
        *_LATEST_POINTS_SCHEMA.names,
        is_poor(F.col("aqi")).alias("is_poor"),
        F.coalesce(is_poor(F.col("before.aqi")), F.lit(False)).alias("was_poor"),
    )
