"""Random forest training and evaluation plans."""

from pyspark.sql import DataFrame, SparkSession

from airshed.functions.validity import has_finite_features
from airshed.jobs import launcher, training
from airshed.models.features import as_doubles, feature_array
from airshed.models.scoring import sort_for_scoring, with_prediction
from airshed.operators.series import distinct_rows
from airshed.schema import ROW_KEY
from airshed.sources.dataset import history, read_request_logs, table_path
from airshed.sources.workspace import scratch_path


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the ten features of each history row in model input order, excluding the label."""
    return history(spark, data_dir).select(
        *ROW_KEY, *as_doubles(["time_epoch"]), feature_array().alias("features")
    )


def train_aqi_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the main forest on the full history, save and reload it, then score the training rows."""
    forest = training.train_on_history(
        spark, table_path(data_dir, "observations"), scratch_path(spark, "model")
    )
    train_df = distinct_rows(history(spark, data_dir).filter(has_finite_features()))
    return with_prediction(sort_for_scoring(train_df), forest).select(
        *ROW_KEY, "station_id", "aqi", "pred_aqi"
    )


def run_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run landing, ingestion, training and serving on the request logs; return each station's current prediction."""
    return launcher.run_pipeline(
        *read_request_logs(spark, data_dir), scratch_path(spark, "run")
    )


def evaluate_forest_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a forest with the last two days held out and return its holdout predictions."""
    return training.evaluate_holdout(
        history(spark, data_dir), scratch_path(spark, "report")
    )


def tune_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validation errors of four forest sizes, refitting and saving the best model."""
    return training.tune(history(spark, data_dir), scratch_path(spark, "model"))


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten features by importance."""
    return training.feature_importance(history(spark, data_dir))


def train_horizon_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a ten-minute forecast model and evaluate it on the last two days."""
    return training.train_horizon_forecast(
        history(spark, data_dir), scratch_path(spark, "model")
    )


def train_station_forests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one forest per station and score each point with its station's model."""
    return training.train_station_forests(
        history(spark, data_dir), scratch_path(spark, "station_forests")
    )
