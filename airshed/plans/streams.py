"""Plans that run each streaming job until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from airshed.jobs.dashboard import SCORE_COLUMNS
from airshed.jobs.legacy import LEGACY_HISTORY
from airshed.jobs.training import train_on_history
from airshed.models.store import MAIN_MODEL, SMALL_MODEL, load_deployed_model
from airshed.schema import DATED_OBSERVATIONS_SCHEMA, READING
from airshed.sources.dataset import (
    stream_landed_files,
    forest_nodes,
    read_request_logs,
    stream_table,
    table_path,
)
from airshed.sources.tables import read_parquet
from airshed.sources.workspace import scratch_path
from airshed.streaming import alerts, ingest, legacy, live_tables, scoring


def stream_collect_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming collector on the landed files and return the resulting history."""
    path = scratch_path(spark, "history")
    ingest.collect(
        stream_landed_files(spark, data_dir), path, drain=True
    ).awaitTermination()
    return read_parquet(spark, path, DATED_OBSERVATIONS_SCHEMA)


def stream_pair_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming producer and return the joined weather and air responses."""
    weather_df, air_df = read_request_logs(spark, data_dir, streaming=True)
    path = scratch_path(spark, "pairs")
    ingest.pair_responses(
        weather_df, air_df, path, scratch_path(spark, "landing"), drain=True
    ).awaitTermination()
    return read_parquet(spark, path, ingest.PAIRS_SCHEMA)


def stream_provider_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provider's weather updates, dropping duplicates caused by frequent polling."""
    path = scratch_path(spark, "updates")
    ingest.track_provider_updates(
        stream_landed_files(spark, data_dir), path, drain=True
    ).awaitTermination()
    return read_parquet(spark, path, ingest.PROVIDER_UPDATES_SCHEMA)


def stream_latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the live table of each station's latest reading."""
    path = scratch_path(spark, "latest_readings")
    live_tables.track_latest_readings(
        stream_landed_files(spark, data_dir), path, drain=True
    ).awaitTermination()
    return live_tables.latest_readings(spark, path).read()


def stream_recent_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the live table of each station's last ten readings."""
    path = scratch_path(spark, "recent_readings")
    live_tables.track_recent_readings(
        stream_landed_files(spark, data_dir), path, drain=True
    ).awaitTermination()
    return live_tables.recent_readings(spark, path).read()


def stream_window_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the live table of ten-minute sliding window aggregates."""
    path = scratch_path(spark, "window_summaries")
    live_tables.track_window_summaries(
        stream_landed_files(spark, data_dir), path, drain=True
    ).awaitTermination()
    return live_tables.window_summaries(spark, path).read()


def stream_polling_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the live table of each station's sessions of polling activity."""
    path = scratch_path(spark, "polling_sessions")
    live_tables.track_polling_sessions(
        stream_landed_files(spark, data_dir), path, drain=True
    ).awaitTermination()
    return live_tables.polling_sessions(spark, path).read()


def stream_aqi_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the AQI alerts raised and cleared as files arrive."""
    files_df = stream_landed_files(spark, data_dir)
    alerts_dir = scratch_path(spark, "alerts")
    alerts.track_alerts(files_df, alerts_dir, drain=True).awaitTermination()
    return alerts.read_alerts(spark, alerts_dir)


def stream_scored_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming file with the deployed model."""
    forest = load_deployed_model(forest_nodes(spark, data_dir), MAIN_MODEL)
    path = scratch_path(spark, "scored")
    scoring.score_arrivals(
        stream_landed_files(spark, data_dir), forest, MAIN_MODEL, path, drain=True
    ).awaitTermination()
    return scoring.read_scored_history(spark, path).select(
        "file_id", "station_id", *READING, *SCORE_COLUMNS
    )


def stream_score_trained_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a forest on the history, save it and use it to score each incoming file."""
    model_path = scratch_path(spark, "model")
    output_path = scratch_path(spark, "scored")
    train_on_history(spark, table_path(data_dir, "observations"), model_path)
    scoring.serve_saved_model(
        stream_landed_files(spark, data_dir), model_path, output_path, drain=True
    ).awaitTermination()
    scored_df = scoring.read_scored_history(spark, output_path)
    return scored_df.select(
        "file_id", "station_id", "time_epoch", "aqi", "pred_aqi", "forecast_10min"
    )


def stream_newest_only_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay dashboard refreshes at ten-second intervals, scoring only each station's latest file."""
    forest = load_deployed_model(forest_nodes(spark, data_dir), MAIN_MODEL)
    path = scratch_path(spark, "scored")
    files_df = stream_landed_files(spark, data_dir)
    scoring.replay_latest_only(
        files_df, forest, MAIN_MODEL, path, drain=True
    ).awaitTermination()
    scored_df = scoring.read_replayed_history(spark, path)
    return scored_df.select(
        "file_id", "station_id", "refreshed_at", *READING, *SCORE_COLUMNS
    )


def stream_legacy_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each legacy poller write with the small model on arrival, before it can be overwritten."""
    forest = load_deployed_model(forest_nodes(spark, data_dir), SMALL_MODEL)
    path = scratch_path(spark, "scored")
    legacy.score_writes(
        stream_table(spark, data_dir, "legacy_writes"), forest, path, drain=True
    ).awaitTermination()
    return read_parquet(spark, path, LEGACY_HISTORY)
