"""End-to-end batch pipeline, from request logs to each station's current prediction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.validity import has_finite_features
from airshed.jobs.ingest import land, append_new_rows, read_history
from airshed.jobs.training import train_on_history
from airshed.models.forest import MAIN_FOREST, ForestSettings
from airshed.models.scoring import Model, with_forecast
from airshed.operators.envelopes import extract_observations
from airshed.schema import READING, TIME_ORDER
from airshed.sources.landing import read_landing_folder


def run_pipeline(
    weather: DataFrame,
    air: DataFrame,
    folder: str,
    settings: ForestSettings = MAIN_FOREST,
) -> DataFrame:
    """Land, ingest, train and predict, storing `landing`, `history` and `model` under `folder`.

    Each stage reads the completed output of the previous one. Landing and ingestion are idempotent,
    so the whole pipeline can safely be rerun after an interruption.
    """
    spark = weather.sparkSession
    landing_path, history_path, model_path = (
        f"{folder}/{name}" for name in ("landing", "history", "model")
    )
    land(weather, air, landing_path)
    append_new_rows(
        extract_observations(read_landing_folder(spark, landing_path)), history_path
    )
    model = train_on_history(spark, history_path, model_path, settings)
    return _current_predictions(read_history(spark, history_path), model)


def _current_predictions(history: DataFrame, model: Model | None) -> DataFrame:
    reading = F.struct(F.col("file_id").alias("poll_id"), *READING)
    latest_readings = (
        history.filter(has_finite_features())
        .groupBy("station_id")
        .agg(
            F.count("*").alias("history_rows"),
            F.max_by(reading, F.struct(*TIME_ORDER, -F.col("air_pos"))).alias("last"),
        )
        .select("station_id", "history_rows", "last.*")
    )
    return with_forecast(latest_readings, model).select(
        "station_id",
        "history_rows",
        "poll_id",
        "time_epoch",
        "aqi",
        "pred_aqi",
        "forecast_10min",
    )
