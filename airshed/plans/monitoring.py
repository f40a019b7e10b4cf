"""Plans for batch scoring and evaluating the deployed models on the history."""

from pyspark.sql import DataFrame, SparkSession

from airshed.jobs import monitoring
from airshed.models.store import MAIN_MODEL, SMALL_MODEL, load_deployed_model
from airshed.sources.dataset import forest_nodes, history, landed_files
from airshed.sources.tables import read_parquet
from airshed.sources.workspace import scratch_path


def score_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the full history and write the predictions to a table."""
    forest = load_deployed_model(forest_nodes(spark, data_dir), MAIN_MODEL)
    scored_df = monitoring.score_history(history(spark, data_dir), forest)
    path = scratch_path(spark, "scored")
    scored_df.write.parquet(path)
    return read_parquet(spark, path, scored_df.schema)


def prediction_error_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the main model's error metrics per station and day."""
    forest = load_deployed_model(forest_nodes(spark, data_dir), MAIN_MODEL)
    return monitoring.error_by_day(history(spark, data_dir), forest)


def prediction_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the main model's confusion matrix."""
    forest = load_deployed_model(forest_nodes(spark, data_dir), MAIN_MODEL)
    return monitoring.confusion_matrix(history(spark, data_dir), forest)


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each ten-minute forecast against the AQI observed ten minutes later."""
    forest = load_deployed_model(forest_nodes(spark, data_dir), MAIN_MODEL)
    return monitoring.backtest(history(spark, data_dir), forest)


def compare_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the main and small models per station."""
    nodes_df = forest_nodes(spark, data_dir)
    main_forest = load_deployed_model(nodes_df, MAIN_MODEL)
    small_forest = load_deployed_model(nodes_df, SMALL_MODEL)
    return monitoring.compare_models(
        history(spark, data_dir), main_forest, small_forest
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift in the landed files, using the history as the baseline."""
    return monitoring.feature_drift(
        history(spark, data_dir), landed_files(spark, data_dir)
    )


def explain_latest_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature contributions for each station's latest prediction."""
    forest = load_deployed_model(forest_nodes(spark, data_dir), MAIN_MODEL)
    if forest is None:
        raise LookupError(
            f"no model named {MAIN_MODEL!r} is deployed, so there is nothing to explain"
        )
    return monitoring.explain_latest(history(spark, data_dir), forest)
