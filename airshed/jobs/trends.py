"""Per-station time series analysis: runs, pollution episodes, rolling means, resampling and spike detection."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.aqi import is_valid_aqi, is_poor
from airshed.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    as_timestamp,
    hour_start,
    period_start,
)
from airshed.operators.joins import join_lookup
from airshed.operators.ranks import unpivot_columns, median_and_mad
from airshed.operators.series import history_points, latest, plausible_points
from airshed.operators.slices import RangeSlices
from airshed.operators.timeline import join_per_second, trailing_sums
from airshed.schema import MEASUREMENTS, POLLUTANTS, TIME_ORDER
from airshed.sources.workspace import materialize

EPISODE_GAP_SECONDS = 2 * SECONDS_PER_HOUR
TRANSITION_LEAD_HOURS = (1, 6, 24)
GRID_SECONDS = 10 * SECONDS_PER_MINUTE
FORWARD_FILL_SECONDS = SECONDS_PER_HOUR
CHART_BUCKETS = 200
CHART_COLUMNS = ("temp", "humidity", "aqi")

SPIKE_SCORE_THRESHOLD = 10
SPIKE_MIN_HOURS = 24
# Scales a median absolute deviation to the standard deviation of normally distributed values.
MAD_TO_SIGMA = 1.4826


def collapse_consecutive_duplicates(history: DataFrame) -> DataFrame:
    """Collapse each station's consecutive polls with identical readings into one row per run (SCD Type 2).

    A run is valid from its first poll until the next run starts; `valid_to` is null for the current run.
    """
    points = RangeSlices(history, ["station_id"], TIME_ORDER).count_changes(
        history_points(history),
        F.struct(*MEASUREMENTS),
        lambda prev, curr: ~curr.eqNullSafe(prev),
        "run_no",
    )
    # Emit the first point of a run for the previous run as well, to set that run's `valid_to`.
    closing_flags = F.when(
        F.col("is_change") & (F.col("run_no") > 1), F.lit([False, True])
    ).otherwise(F.lit([False]))
    closes_run = F.col("closes")
    timestamp = as_timestamp("time_epoch")
    return (
        points.withColumn("closes", F.explode(closing_flags))
        .groupBy(
            "station_id", (F.col("run_no") - closes_run.cast("int")).alias("run_no")
        )
        .agg(
            F.count_if(~closes_run).alias("polls"),
            F.min(timestamp).alias("valid_from"),
            F.max(F.when(~closes_run, timestamp)).alias("last_seen"),
            F.max(F.when(closes_run, timestamp)).alias("valid_to"),
            *(
                F.max(F.when(~closes_run, F.col(name))).alias(name)
                for name in MEASUREMENTS
            ),
        )
    )


def find_pollution_episodes(history: DataFrame) -> DataFrame:
    """Sessionize each station's Poor or Very Poor readings. A better AQI or a gap over two hours ends an episode."""

    def is_episode_start(prev: Column, curr: Column) -> Column:
        continues_episode = prev["is_poor"] & (
            curr["time_epoch"] - prev["time_epoch"] <= EPISODE_GAP_SECONDS
        )
        return curr["is_poor"] & (prev.isNull() | ~continues_episode)

    has_poor_aqi = is_poor(F.col("aqi"))
    epoch = F.col("time_epoch")
    points = RangeSlices(history, ["station_id"], TIME_ORDER).count_changes(
        plausible_points(history),
        F.struct(has_poor_aqi.alias("is_poor"), epoch),
        is_episode_start,
        "episode_no",
    )
    return (
        points.filter(has_poor_aqi)
        .groupBy("station_id", "episode_no")
        .agg(
            as_timestamp(F.min(epoch)).alias("started_at"),
            as_timestamp(F.max(epoch)).alias("ended_at"),
            (F.max(epoch) - F.min(epoch)).alias("duration_seconds"),
            F.count("*").alias("points"),
            F.max("aqi").alias("max_aqi"),
            F.max("pm2_5").alias("peak_pm2_5"),
            as_timestamp(F.max_by(epoch, F.struct("pm2_5", -epoch))).alias("peak_at"),
        )
    )


def rolling_means(history: DataFrame) -> DataFrame:
    """Compute trailing means at each point over standard exposure periods: 24 hours for particulates, 8 for ozone."""
    points = plausible_points(history)
    key_cols = ["station_id", "time_epoch"]
    sums = points.groupBy(*key_cols).agg(
        F.count("*").alias("points"),
        *(F.sum(name).alias(name) for name in ("pm2_5", "pm10", "o3")),
    )
    ozone_specs = {
        "points_8h": ("points", 8 * SECONDS_PER_HOUR),
        "o3_sum": ("o3", 8 * SECONDS_PER_HOUR),
    }
    sums = trailing_sums(
        sums,
        SECONDS_PER_DAY,
        points_24h="points",
        pm2_5_sum="pm2_5",
        pm10_sum="pm10",
        **ozone_specs,
    )
    return join_per_second(points.select("file_id", *key_cols), sums).select(
        "file_id",
        *key_cols,
        "points_24h",
        "points_8h",
        (F.col("pm2_5_sum") / F.col("points_24h")).alias("pm2_5_24h"),
        (F.col("pm10_sum") / F.col("points_24h")).alias("pm10_24h"),
        (F.col("o3_sum") / F.col("points_8h")).alias("o3_8h"),
    )


def aqi_transitions(history: DataFrame) -> DataFrame:
    """Compute AQI class transition frequencies across all stations at lead times of 1, 6 and 24 hours."""
    hourly_aqi = (
        history_points(history)
        .filter(is_valid_aqi(F.col("aqi")))
        .groupBy(
            "station_id",
            period_start(F.col("time_epoch"), SECONDS_PER_HOUR).alias("hour"),
        )
        .agg(F.max_by("aqi", F.struct(*TIME_ORDER)).alias("from_aqi"))
    )
    # Each window partition has at most one row per hour, regardless of the station's polling frequency.
    station_window = Window.partitionBy("station_id").orderBy("hour")
    future_classes = (
        F.struct(
            F.lit(lead).alias("lead_hours"),
            F.max("from_aqi")
            .over(
                station_window.rangeBetween(
                    lead * SECONDS_PER_HOUR, lead * SECONDS_PER_HOUR
                )
            )
            .alias("to_aqi"),
        )
        for lead in TRANSITION_LEAD_HOURS
    )
    return (
        hourly_aqi.withColumn("later", F.array(*future_classes))
        .select("from_aqi", F.inline("later"))
        .filter(F.col("to_aqi").isNotNull())
        .groupBy("lead_hours", "from_aqi", "to_aqi")
        .agg(F.count("*").alias("pairs"))
        .withColumn(
            "share",
            F.col("pairs")
            / F.sum("pairs").over(Window.partitionBy("lead_hours", "from_aqi")),
        )
    )


def resample(history: DataFrame) -> DataFrame:
    """Resample all stations to a shared ten-minute grid, forward-filling points that are under an hour old."""
    epoch = F.col("time_epoch")
    first_grid = F.col("first_grid")
    points = history_points(history).withColumn(
        "first_grid", period_start(epoch + GRID_SECONDS - 1, GRID_SECONDS)
    )
    # Only the latest point at or before each grid time is used, leaving at most six rows per station and hour.
    points = latest(points, ["station_id", "first_grid"])
    replaced_at = F.lead(first_grid).over(
        Window.partitionBy("station_id").orderBy(first_grid)
    )
    return (
        points.withColumn("expires", F.least(replaced_at, epoch + FORWARD_FILL_SECONDS))
        .withColumn(
            "grid",
            F.explode(
                F.sequence(first_grid, F.col("expires") - 1, F.lit(GRID_SECONDS))
            ),
        )
        .select(
            "station_id",
            as_timestamp("grid").alias("grid_time"),
            "file_id",
            (F.col("grid") - epoch).alias("age_seconds"),
            *MEASUREMENTS,
        )
    )


def downsample(history: DataFrame, num_buckets: int = CHART_BUCKETS) -> DataFrame:
    """Downsample each station's series for line charts: first, last, min and max per equal-width time bucket."""
    epoch = F.col("time_epoch")
    sort_key = F.struct(*TIME_ORDER)
    chart_values = F.struct(*CHART_COLUMNS)
    points = RangeSlices(history, ["station_id"], TIME_ORDER).extremes(
        history_points(history), epoch, "lo", "hi"
    )
    bucket = F.expr(f"{num_buckets} * (time_epoch - lo) DIV (hi - lo + 1)").cast("int")
    summary = points.groupBy("station_id", bucket.alias("bucket_no")).agg(
        F.count("*").alias("points"),
        as_timestamp(F.min(epoch)).alias("first_time"),
        as_timestamp(F.max(epoch)).alias("last_time"),
        F.min_by(chart_values, sort_key).alias("first"),
        F.max_by(chart_values, sort_key).alias("last"),
        F.struct(*(F.min(name).alias(name) for name in CHART_COLUMNS)).alias("min"),
        F.struct(*(F.max(name).alias(name) for name in CHART_COLUMNS)).alias("max"),
    )
    stat_cols = {f"{stat}_value": stat for stat in ("first", "last", "min", "max")}
    series = (
        F.struct(
            F.lit(name).alias("series"),
            *(
                F.col(stat)[name].cast("double").alias(output_col)
                for output_col, stat in stat_cols.items()
            ),
        )
        for name in CHART_COLUMNS
    )
    return summary.select("*", F.inline(F.array(*series))).select(
        "station_id",
        "series",
        "bucket_no",
        "points",
        "first_time",
        "last_time",
        *stat_cols,
    )


def detect_pollutant_spikes(history: DataFrame) -> DataFrame:
    """Return pollutant readings whose robust z-score exceeds `SPIKE_SCORE_THRESHOLD`.

    Scores use the station's exact median and median absolute deviation, which are robust to the spikes
    themselves. Only stations with points in at least 24 distinct hours are scored.
    """
    key_cols = ["file_id", "station_id", "time_epoch"]
    points = materialize(plausible_points(history).select(*key_cols, *POLLUTANTS))
    eligible_stations = materialize(
        points.groupBy("station_id")
        .agg(
            F.count("*").alias("points"),
            F.count_distinct(hour_start(F.col("time_epoch"))).alias("hours"),
        )
        .filter(F.col("hours") >= SPIKE_MIN_HOURS)
    )
    baselines = materialize(
        median_and_mad(points, eligible_stations, POLLUTANTS, "pollutant")
    )
    unpivoted = unpivot_columns(points, key_cols, POLLUTANTS, "pollutant")
    return (
        join_lookup(unpivoted, baselines, ["station_id", "pollutant"], ["file_id"])
        .withColumn(
            "score",
            F.try_divide(
                F.col("value") - F.col("median_value"), MAD_TO_SIGMA * F.col("mad")
            ),
        )
        .filter(F.col("score") > SPIKE_SCORE_THRESHOLD)
        .select(
            "file_id",
            "pollutant",
            "station_id",
            "time_epoch",
            "value",
            "median_value",
            "mad",
            "score",
        )
    )
