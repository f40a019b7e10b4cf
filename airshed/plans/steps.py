"""Individual job transformations, exposed separately to debug dropped rows and changed values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions import aqi, clock, formatting
from airshed.jobs import ingest, legacy
from airshed.jobs.training import train_on_history
from airshed.models.features import as_doubles
from airshed.models.forest import SMALL_FOREST, Forest
from airshed.models.scoring import score_points, with_forecast, with_prediction
from airshed.models.store import (
    MAIN_MODEL,
    SMALL_MODEL,
    load_deployed_model,
    export_model_nodes,
)
from airshed.operators import envelopes, responses, series
from airshed.schema import (
    AIR_COLUMNS,
    FEATURES,
    FOREST_NODES_SCHEMA,
    LEGACY_ENVELOPE_SCHEMA,
    POINTS_SCHEMA,
    READING,
    ROW_KEY,
    WEATHER_COLUMNS,
)
from airshed.sources import dataset
from airshed.sources.landing import stream_landing_folder
from airshed.sources.tables import create_empty_df
from airshed.sources.workspace import scratch_path
from airshed.streaming.ingest import collect


def filtered_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed files matching `*.json`, which are the ones the jobs read."""
    return envelopes.filter_json_files(
        dataset.read_table(spark, data_dir, "landed_files")
    )


def json_scan_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every legacy poller write, including malformed ones."""
    parsed_df = envelopes.parse_envelopes(
        dataset.legacy_writes(spark, data_dir), LEGACY_ENVELOPE_SCHEMA
    )
    return envelopes.project_weather(parsed_df, envelopes.PROVIDER_TIME_FIELD).select(
        "write_id",
        F.col("envelope").isNotNull().alias("is_envelope"),
        F.col("time_epoch").alias("weather_dt"),
        *WEATHER_COLUMNS,
        envelopes.air_element_count().alias("air_elements"),
    )


def source_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source file name and modification time for each ingested row."""
    return envelopes.flatten(_read_envelopes(spark, data_dir)).select(
        *ROW_KEY,
        F.col("file_name").alias("source_file"),
        F.col("modified_at").alias("source_mtime"),
    )


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full history the same way the training job does."""
    return ingest.read_history(spark, dataset.table_path(data_dir, "observations"))


def project_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the poll time and weather values of each landed file, before incomplete rows are dropped."""
    return envelopes.project_weather(_read_envelopes(spark, data_dir)).select(
        "file_id", "time_epoch", *WEATHER_COLUMNS
    )


def explode_air(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the air arrays and return each element's position and measurement time."""
    return envelopes.explode_air(_read_envelopes(spark, data_dir)).select(
        *ROW_KEY, F.col("element.dt").alias("air_dt")
    )


def project_pollutants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the AQI and pollutants of each air element, before incomplete rows are dropped."""
    exploded_df = envelopes.explode_air(_read_envelopes(spark, data_dir))
    return envelopes.project_pollutants(exploded_df).select(*ROW_KEY, *AIR_COLUMNS)


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the air elements that have all six values, regardless of the envelope's weather fields."""
    return envelopes.drop_incomplete(project_pollutants(spark, data_dir), AIR_COLUMNS)


def flatten_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that a collector run would append."""
    return envelopes.extract_observations(dataset.landed_files(spark, data_dir))


def flatten_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete rows from all legacy poller writes, including overwritten ones."""
    parsed_df = legacy.parse_legacy_rows(dataset.legacy_writes(spark, data_dir))
    return parsed_df.select("write_id", "air_pos", "station_id", *READING)


def feature_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the time and ten features of each history row as doubles, excluding the label."""
    return dataset.history(spark, data_dir).select(
        *ROW_KEY, *as_doubles(["time_epoch", *FEATURES])
    )


def assemble_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the envelopes that the producer would write to the landing folder."""
    return responses.assemble_envelopes(*dataset.read_request_logs(spark, data_dir))


def assemble_envelope_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the envelopes that the legacy producer would write, including those for failed polls."""
    return responses.assemble_legacy_envelopes(
        *dataset.read_request_logs(spark, data_dir)
    )


def newest_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest file per station, valid or not, as selected by a dashboard refresh."""
    return series.newest_files(filtered_scan(spark, data_dir).drop("content"))


def min_history_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy points for stations that meet the minimum point count for display."""
    points_df = legacy.get_numbered_points(dataset.legacy_writes(spark, data_dir))
    return points_df.select("write_id", "station_id", "point_no", "points")


def first_row_per_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one point per file in the history."""
    return series.history_points(dataset.history(spark, data_dir))


def latest_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's latest point in the history."""
    return series.latest(first_row_per_envelope(spark, data_dir))


def recent_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's last ten points in the history."""
    return series.recent(first_row_per_envelope(spark, data_dir))


def scored_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard's scored history from the landed files in one batch."""
    points_df = envelopes.extract_points(dataset.landed_files(spark, data_dir)).select(
        *POINTS_SCHEMA.names
    )
    return score_points(points_df, _load_main_model(spark, data_dir))


def history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the scored points from the history and the landed files; a file in both appears twice."""
    history_df = first_row_per_envelope(spark, data_dir).select(*POINTS_SCHEMA.names)
    return score_points(history_df, _load_main_model(spark, data_dir)).unionByName(
        scored_history(spark, data_dir)
    )


def score_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each history row with the deployed model."""
    return _select_with_prediction(spark, data_dir)


def forecast_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten-minute persistence forecast for each history row."""
    return _select_with_prediction(spark, data_dir, F.col("forecast_10min"))


def round_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each prediction to an AQI class."""
    return _select_with_prediction(
        spark, data_dir, aqi.aqi_class(F.col("pred_aqi")).alias("pred_class")
    )


def aqi_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each prediction with its nearest AQI class."""
    return _select_with_prediction(
        spark, data_dir, aqi.aqi_label(F.col("pred_aqi")).alias("pred_label")
    )


def aqi_label_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each prediction that exactly matches an AQI class."""
    return _select_with_prediction(
        spark, data_dir, aqi.strict_aqi_label(F.col("pred_aqi")).alias("strict_label")
    )


def aqi_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each prediction for display on the dashboard."""
    return _select_with_prediction(
        spark, data_dir, aqi.aqi_display(F.col("pred_aqi")).alias("predicted_aqi")
    )


def prediction_residual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each residual as predicted minus reported AQI."""
    return _select_with_prediction(
        spark, data_dir, aqi.residual(F.col("pred_aqi"), F.col("aqi")).alias("residual")
    )


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each history row's epoch time to a timestamp and a UTC date."""
    epoch = F.col("time_epoch")
    time_columns = clock.as_timestamp(epoch).alias("time"), clock.utc_date(epoch).alias(
        "obs_date"
    )
    return dataset.history(spark, data_dir).select(*ROW_KEY, epoch, *time_columns)


def shift_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the forecast target time for each history row."""
    forecast_time = clock.as_timestamp(
        clock.add_forecast_horizon(F.col("time_epoch"))
    ).alias("forecast_time")
    return dataset.history(spark, data_dir).select(
        *ROW_KEY, "time_epoch", forecast_time
    )


def format_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each history row's measurements for the dashboard cards."""
    return dataset.history(spark, data_dir).select(
        *ROW_KEY, *formatting.format_metrics(formatting.CARD_DECIMALS)
    )


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the producer's JSON files to a landing folder and return the rows the streaming collector ingests."""
    landing_dir = scratch_path(spark, "landing")
    history_path = scratch_path(spark, "history")
    ingest.land(*dataset.read_request_logs(spark, data_dir), landing_dir)
    collect(
        stream_landing_folder(spark, landing_dir), history_path, drain=True
    ).awaitTermination()
    return ingest.read_history(spark, history_path)


def model_save(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a small forest on the full history, save it and export its node table for deployment."""
    model_path = scratch_path(spark, "model")
    if (
        train_on_history(
            spark,
            dataset.table_path(data_dir, "observations"),
            model_path,
            SMALL_FOREST,
        )
        is None
    ):
        return create_empty_df(spark, FOREST_NODES_SCHEMA)
    return export_model_nodes(spark, model_path, SMALL_MODEL)


def model_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a small forest on the history, save and reload it, then score the landed points."""
    history_path = dataset.table_path(data_dir, "observations")
    model_path = scratch_path(spark, "model")
    points_df = envelopes.extract_points(dataset.landed_files(spark, data_dir))
    scored_df = with_prediction(
        points_df, train_on_history(spark, history_path, model_path, SMALL_FOREST)
    )
    return scored_df.select("file_id", "station_id", "time_epoch", "aqi", "pred_aqi")


def _read_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    return envelopes.parse_envelopes(
        envelopes.filter_json_files(dataset.landed_files(spark, data_dir))
    )


def _load_main_model(spark: SparkSession, data_dir: str) -> Forest | None:
    return load_deployed_model(dataset.forest_nodes(spark, data_dir), MAIN_MODEL)


def _select_with_prediction(
    spark: SparkSession, data_dir: str, *derived: Column
) -> DataFrame:
    scored_df = with_forecast(
        dataset.history(spark, data_dir), _load_main_model(spark, data_dir)
    )
    return scored_df.select(*ROW_KEY, "pred_aqi", *derived)
