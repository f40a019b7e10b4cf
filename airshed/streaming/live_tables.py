"""Tables updated incrementally from incoming files. Results are unaffected by arrival order or restarts.

Each table has two functions: one opens the table, whose `read()` returns the current snapshot at any time, and
the other starts the streaming query that keeps it up to date.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airshed.functions.aqi import aqi_label
from airshed.functions.clock import SECONDS_PER_HOUR, as_timestamp, period_start
from airshed.functions.validity import is_plausible
from airshed.operators.envelopes import (
    envelope_rejection_reason,
    filter_json_files,
    extract_points,
    parse_envelopes,
)
from airshed.operators.series import latest, recent
from airshed.schema import (
    DOUBLE,
    INT,
    LONG,
    POINTS_SCHEMA,
    READING,
    READING_TYPES,
    STRING,
    TIME_ORDER,
    TIMESTAMP,
    make_struct,
)
from airshed.sources.tables import UpsertTable
from airshed.streaming.runner import for_each_batch, state_on_disk

WINDOW_LENGTH = "10 minutes"
WINDOW_SLIDE = "5 minutes"
SESSION_GAP_SECONDS = 2 * SECONDS_PER_HOUR

_LATEST_READINGS_SCHEMA = make_struct(
    station_id=LONG, file_id=LONG, points_seen=LONG, **READING_TYPES, aqi_label=STRING
)
_RECENT_READINGS_SCHEMA = make_struct(
    station_id=LONG, row_no=INT, file_id=LONG, **READING_TYPES
)
_WINDOW_SUMMARIES_SCHEMA = make_struct(
    station_id=LONG,
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    points=LONG,
    mean_temp=DOUBLE,
    mean_humidity=DOUBLE,
    mean_pm2_5=DOUBLE,
    max_aqi=INT,
)
_SESSIONS_SCHEMA = make_struct(
    station_id=LONG,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    files=LONG,
    usable_files=LONG,
)


def latest_readings(spark: SparkSession, path: str) -> UpsertTable:
    """Open the table of each station's latest point and total point count."""
    return UpsertTable(
        spark,
        path,
        _LATEST_READINGS_SCHEMA,
        lambda df: latest(df, order=["points_seen"]),
    )


def track_latest_readings(
    files: DataFrame, path: str, drain: bool = False
) -> StreamingQuery:
    """Maintain `latest_readings` with one state row per station. Late points only increment the count."""
    readings = (
        extract_points(files)
        .groupBy("station_id")
        .agg(
            F.max_by(F.struct("file_id", *READING), F.struct(*TIME_ORDER)).alias(
                "last"
            ),
            F.count("*").alias("points_seen"),
        )
        .select("*", "last.*", aqi_label(F.col("last.aqi")).alias("aqi_label"))
    )
    table = latest_readings(files.sparkSession, path)
    return for_each_batch(
        readings,
        path,
        drain,
        lambda batch_df, load_id: table.upsert(batch_df, load_id, merged=True),
    )


def recent_readings(spark: SparkSession, path: str) -> UpsertTable:
    """Open the table of each station's ten most recent points, numbered from oldest to newest."""
    return UpsertTable(spark, path, _RECENT_READINGS_SCHEMA, recent)


def track_recent_readings(
    files: DataFrame, path: str, drain: bool = False
) -> StreamingQuery:
    """Maintain `recent_readings`. A late point is inserted in order if it is among the ten most recent."""
    table = recent_readings(files.sparkSession, path)
    return for_each_batch(
        extract_points(files).select(*POINTS_SCHEMA.names),
        path,
        drain,
        lambda batch_df, load_id: table.upsert(recent(batch_df), load_id, merged=True),
    )


def window_summaries(spark: SparkSession, path: str) -> UpsertTable:
    """Open the table of per-station aggregates over ten-minute windows that slide every five minutes."""
    return UpsertTable(
        spark,
        path,
        _WINDOW_SUMMARIES_SCHEMA,
        lambda df: latest(df, ["station_id", "window_start"], ["points"]),
    )


def track_window_summaries(
    files: DataFrame, path: str, drain: bool = False
) -> StreamingQuery:
    """Maintain `window_summaries`. Window state is kept on disk indefinitely so that late files can update it."""
    points = (
        extract_points(files)
        .filter(is_plausible())
        .withColumn("time", as_timestamp("time_epoch"))
    )
    windows = (
        points.groupBy("station_id", F.window("time", WINDOW_LENGTH, WINDOW_SLIDE))
        .agg(
            F.count("*").alias("points"),
            *(
                F.avg(name).alias(f"mean_{name}")
                for name in ("temp", "humidity", "pm2_5")
            ),
            F.max("aqi").alias("max_aqi"),
        )
        .withColumns(
            {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
        )
    )
    table = window_summaries(files.sparkSession, path)
    with state_on_disk(files.sparkSession):
        return for_each_batch(
            windows,
            path,
            drain,
            lambda batch_df, load_id: table.upsert(batch_df, load_id, merged=True),
        )


def polling_sessions(spark: SparkSession, path: str) -> UpsertTable:
    """Open the table of per-station sessions (files landed at most two hours apart), including open sessions."""
    return UpsertTable(spark, path, _SESSIONS_SCHEMA, _merge_sessions)


def track_polling_sessions(
    files: DataFrame, path: str, drain: bool = False
) -> StreamingQuery:
    """Maintain `polling_sessions`. An out-of-order file may merge two sessions into one.

    `session_window` would withhold open sessions and drop late files. Instead, each file starts as its own
    session, and the table merges sessions that fall within the session gap.
    """
    file_sessions = parse_envelopes(filter_json_files(files)).select(
        "station_id",
        F.col("modified_at").alias("started_at"),
        F.col("modified_at").alias("ended_at"),
        F.lit(1).alias("files"),
        envelope_rejection_reason().isNull().cast("int").alias("usable_files"),
    )
    return for_each_batch(
        file_sessions, path, drain, polling_sessions(files.sparkSession, path).upsert
    )


def _merge_sessions(sessions: DataFrame) -> DataFrame:
    session_aggs = (
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("files").alias("files"),
        F.sum("usable_files").alias("usable_files"),
    )
    # Sessions starting in the same two-hour bucket always merge, so pre-aggregate to at most 12 rows per station-day.
    time_bucket = period_start(F.unix_seconds("started_at"), SESSION_GAP_SECONDS).alias(
        "block"
    )
    bucketed_df = sessions.groupBy("station_id", time_bucket).agg(*session_aggs)
    station_window = Window.partitionBy("station_id").orderBy("block")
    max_previous_end = F.max("ended_at").over(
        station_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.col("started_at") > max_previous_end + datetime.timedelta(
        seconds=SESSION_GAP_SECONDS
    )
    sessionized_df = bucketed_df.withColumn("opens", is_new_session).withColumn(
        "session_no", F.count_if("opens").over(station_window)
    )
    return sessionized_df.groupBy("station_id", "session_no").agg(*session_aggs)
