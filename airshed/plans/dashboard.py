"""Dashboard queries built from the landed files and the deployed model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.clock import SECONDS_PER_DAY, period_start
from airshed.jobs import dashboard
from airshed.models.store import MAIN_MODEL, SMALL_MODEL, load_deployed_model
from airshed.operators.envelopes import extract_points
from airshed.sources.dataset import forest_nodes, landed_files, read_table
from airshed.sources.workspace import scratch_path
from airshed.streaming.scoring import history_rows, read_scored_history

PENDING_MODEL = "pending"


def serve_newest_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction and forecast for each station's newest file, as in a single dashboard refresh."""
    forest = load_deployed_model(forest_nodes(spark, data_dir), MAIN_MODEL)
    return dashboard.score_latest_files(
        read_table(spark, data_dir, "landed_files"), forest
    )


def score_without_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings served when the requested model has not been deployed yet."""
    forest = load_deployed_model(forest_nodes(spark, data_dir), PENDING_MODEL)
    return dashboard.readings(extract_points(landed_files(spark, data_dir)), forest)


def dashboard_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard card values for each station."""
    forest = load_deployed_model(forest_nodes(spark, data_dir), MAIN_MODEL)
    return dashboard.snapshot(extract_points(landed_files(spark, data_dir)), forest)


def dashboard_recent_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's last ten scored points."""
    forest = load_deployed_model(forest_nodes(spark, data_dir), MAIN_MODEL)
    return dashboard.score_recent_rows(
        extract_points(landed_files(spark, data_dir)), forest
    )


def dashboard_weather_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's temperature and humidity time series."""
    return dashboard.weather_trend(extract_points(landed_files(spark, data_dir)))


def dashboard_aqi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's actual, predicted and forecast AQI time series."""
    forest = load_deployed_model(forest_nodes(spark, data_dir), MAIN_MODEL)
    return dashboard.aqi_trend(landed_files(spark, data_dir), forest)


def dashboard_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard from a persisted history that switches from the small to the main model on the last day."""
    files = landed_files(spark, data_dir)
    path = scratch_path(spark, "scored")
    mtime = F.unix_seconds("modified_at")
    cutover = (
        read_table(spark, data_dir, "landed_files")
        .agg(period_start(F.max(mtime), SECONDS_PER_DAY))
        .first()[0]
        or 0
    )
    for model_name, condition in (
        (SMALL_MODEL, mtime < cutover),
        (MAIN_MODEL, mtime >= cutover),
    ):
        forest = load_deployed_model(forest_nodes(spark, data_dir), model_name)
        history_rows(
            extract_points(files.filter(condition)), forest, model_name
        ).write.mode("append").parquet(path)
    return dashboard.overview(read_scored_history(spark, path))
