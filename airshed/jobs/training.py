"""Jobs that train, evaluate and tune random forests on the history table."""

import itertools
import statistics
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from airshed.functions.aqi import aqi_class
from airshed.functions.clock import SECONDS_PER_DAY, period_start
from airshed.functions.validity import has_finite_features
from airshed.jobs.ingest import read_history
from airshed.jobs.monitoring import rmse, with_outcome
from airshed.models.forest import MAIN_FOREST, SMALL_FOREST, ForestSettings
from airshed.models.scoring import sort_for_scoring, with_prediction
from airshed.models.station_forests import (
    POINTS_PER_SHARD,
    fit_station_forests,
    predict_by_station,
    read_station_forests,
    save_station_forests,
    with_shards,
)
from airshed.models.training import fit_forest, fit_forests, train_forest
from airshed.operators.joins import join_lookup
from airshed.operators.series import plausible_points
from airshed.schema import DOUBLE, FEATURES, INT, LONG, STRING, make_struct
from airshed.sources.tables import create_literal_df
from airshed.sources.workspace import materialize

TEST_DAYS = 2
NUM_FOLDS = 3
CANDIDATE_FORESTS = tuple(
    ForestSettings(*params) for params in itertools.product((20, 100), (5, 7))
)
MIN_STATION_POINTS = 50

_IMPORTANCE_SCHEMA = make_struct(
    feature=STRING, feature_no=INT, points=LONG, importance=DOUBLE, rank_no=INT
)
_TUNING_SCHEMA = make_struct(
    num_trees=INT,
    max_depth=INT,
    fold=INT,
    train_points=LONG,
    test_points=LONG,
    baseline_rmse=DOUBLE,
    rmse=DOUBLE,
    chosen=BooleanType(),
)


def train_on_history(
    spark: SparkSession,
    history_path: str,
    model_path: str,
    settings: ForestSettings = MAIN_FOREST,
) -> PipelineModel | None:
    """Train on all history rows with finite features, including duplicates, and save the model.

    Returns the model as loaded from `model_path`, or `None` if the training set is empty.
    """
    return train_forest(
        read_history(spark, history_path).filter(has_finite_features()),
        model_path,
        settings,
    )


def evaluate_holdout(
    history: DataFrame, report_path: str, settings: ForestSettings = MAIN_FOREST
) -> DataFrame:
    """Evaluate a forest against a constant baseline on the last two UTC days, training on the earlier days.

    Readings repeat across polls, so a random split would leak duplicates of test points into the training set.
    Writes the error metrics of both predictors to `report_path` and returns the predictions.
    """
    points = materialize(plausible_points(history))
    is_test = F.col("time_epoch") >= _holdout_start_epoch(points)
    train_df = points.filter(~is_test)
    predictions = materialize(
        with_prediction(points.filter(is_test), fit_forest(train_df, settings)).select(
            "file_id",
            "station_id",
            "aqi",
            F.lit(_mean(train_df, "aqi")).cast("double").alias("baseline"),
            "pred_aqi",
        )
    )
    predicted, actual = F.col("guess"), F.col("aqi")
    report = (
        predictions.unpivot(
            "aqi", ["baseline", F.col("pred_aqi").alias("forest")], "predictor", "guess"
        )
        .groupBy("predictor")
        .agg(
            F.count(predicted).alias("points"),
            F.avg(F.pow(predicted - actual, 2)).alias("mse"),
            rmse(predicted, actual).alias("rmse"),
            F.avg(F.abs(predicted - actual)).alias("mae"),
            F.avg((aqi_class(predicted) == actual).cast("double")).alias(
                "class_agreement"
            ),
        )
    )
    report.write.parquet(report_path)
    return predictions


def tune(
    history: DataFrame,
    model_path: str,
    candidates: Sequence[ForestSettings] = CANDIDATE_FORESTS,
    parallelism: int = 4,
) -> DataFrame:
    """Cross-validate hyperparameters with folds grouped by station, then refit the best on all points and save it.

    Each candidate is fitted separately for each fold. Returns one row per candidate and fold.
    """
    spark = history.sparkSession
    points = materialize(plausible_points(history)).withColumn(
        "fold", F.pmod("station_id", F.lit(NUM_FOLDS))
    )
    fold_counts = dict(points.groupBy("fold").count().collect())
    if len(fold_counts) < 2:
        return create_literal_df(spark, _TUNING_SCHEMA, [])
    with ThreadPoolExecutor(parallelism) as pool:
        futures = {
            fold: pool.submit(
                inheritable_thread_target(spark)(_evaluate_fold),
                points,
                fold,
                candidates,
            )
            for fold in sorted(fold_counts)
        }
    cv_metrics = {
        (settings, fold): futures[fold].result()[settings]
        for settings, fold in itertools.product(candidates, futures)
    }

    def selection_key(settings: ForestSettings) -> tuple[float, int, int]:
        return (
            statistics.fmean(cv_metrics[settings, fold].rmse for fold in fold_counts),
            settings.trees,
            settings.depth,
        )

    best = min(candidates, key=selection_key)
    total = sum(fold_counts.values())
    train_forest(points, model_path, best)
    rows = [
        (
            settings.trees,
            settings.depth,
            fold,
            total - fold_counts[fold],
            fold_counts[fold],
            *metrics,
            settings == best,
        )
        for (settings, fold), metrics in cv_metrics.items()
    ]
    return create_literal_df(spark, _TUNING_SCHEMA, rows)


def feature_importance(
    history: DataFrame, settings: ForestSettings = MAIN_FOREST
) -> DataFrame:
    """Train a forest and rank the ten features by importance, their share of the reduction in squared error."""
    points = materialize(plausible_points(history).select("aqi", *FEATURES))
    model = fit_forest(points, settings)
    importances = (
        model.stages[-1].featureImportances.toArray().tolist()
        if model
        else [0.0] * len(FEATURES)
    )
    ranking = sorted(
        range(len(FEATURES)), key=lambda index: (-importances[index], index)
    )
    point_count = points.count()
    rows = [
        (FEATURES[index], index, point_count, importances[index], rank)
        for rank, index in enumerate(ranking, 1)
    ]
    return create_literal_df(history.sparkSession, _IMPORTANCE_SCHEMA, rows)


def train_horizon_forecast(
    history: DataFrame, model_path: str, settings: ForestSettings = MAIN_FOREST
) -> DataFrame:
    """Train, save and test a model that predicts the AQI ten minutes ahead from the current reading.

    Unlike the dashboard's persistence forecast, this model can anticipate change. It is trained on points whose
    outcome was known before the last two UTC days, and the forecasts for those days are returned.
    """
    points = materialize(plausible_points(history))
    holdout_start = _holdout_start_epoch(points)
    examples = materialize(
        with_outcome(points).filter(F.col("outcome_aqi").isNotNull())
    )
    train_df = examples.filter(F.col("outcome_epoch") < holdout_start)
    model = train_forest(
        train_df, model_path, settings, (*FEATURES, "aqi"), label="outcome_aqi"
    )
    return with_prediction(
        examples.filter(
            (F.col("time_epoch") >= holdout_start) & F.lit(model is not None)
        ),
        model,
    ).select(
        "file_id",
        "aqi",
        "outcome_aqi",
        F.lit(_mean(train_df, "outcome_aqi")).cast("double").alias("baseline"),
        F.col("pred_aqi").alias("forecast_10min"),
    )


def train_station_forests(
    history: DataFrame,
    models_path: str,
    settings: ForestSettings = SMALL_FOREST,
    points_per_shard: int = POINTS_PER_SHARD,
) -> DataFrame:
    """Train and save a forest for each station with enough points, and score each point with its station's model.

    `station_mean` is the baseline prediction. `pred_aqi` is null for stations without a model.
    """
    points = materialize(plausible_points(history).drop("time_epoch"))
    station_stats = points.groupBy("station_id").agg(
        F.count("*").alias("station_points"), F.avg("aqi").alias("station_mean")
    )
    points = with_shards(
        join_lookup(points, materialize(station_stats), ["station_id"], ["file_id"]),
        points_per_shard,
    )
    train_df = points.filter(F.col("station_points") >= MIN_STATION_POINTS)
    save_station_forests(fit_station_forests(train_df, settings), models_path)
    scored = predict_by_station(
        points, read_station_forests(history.sparkSession, models_path)
    )
    return scored.select("file_id", "station_id", "aqi", "station_mean", "pred_aqi")


def _evaluate_fold(
    points: DataFrame, fold: int, sizes: Sequence[ForestSettings]
) -> dict[ForestSettings, Row]:
    """Train on the other folds and return each candidate's `rmse` and the training mean's `baseline_rmse` on `fold`."""
    train_df = points.filter(F.col("fold") != fold)
    test_df = points.filter(F.col("fold") == fold)
    actual = F.col("aqi")
    prediction_cols = {
        "baseline_rmse": F.lit(_mean(train_df, "aqi")),
        "rmse": F.col("pred_aqi"),
    }
    metric_cols = [
        rmse(predicted, actual).alias(name)
        for name, predicted in prediction_cols.items()
    ]
    return {
        settings: with_prediction(sort_for_scoring(test_df), model)
        .agg(*metric_cols)
        .first()
        for settings, model in zip(sizes, fit_forests(train_df, sizes))
    }


def _holdout_start_epoch(points: DataFrame) -> int:
    last_day_start = points.agg(
        period_start(F.max("time_epoch"), SECONDS_PER_DAY)
    ).first()[0]
    return (last_day_start or 0) - (TEST_DAYS - 1) * SECONDS_PER_DAY


def _mean(df: DataFrame, column: str) -> float | None:
    return df.agg(F.avg(column)).first()[0]
