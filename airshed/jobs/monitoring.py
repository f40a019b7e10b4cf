"""Batch scoring and performance monitoring for deployed models."""

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.aqi import (
    AQI_LABELS,
    UNKNOWN_LABEL,
    aqi_class,
    aqi_label,
    residual,
    strict_aqi_label,
)
from airshed.functions.clock import (
    FORECAST_MINUTES,
    SECONDS_PER_MINUTE,
    as_timestamp,
    add_forecast_horizon,
    utc_date,
)
from airshed.functions.validity import is_plausible
from airshed.models.features import as_doubles
from airshed.models.forest import Forest
from airshed.models.scoring import (
    contributions,
    prediction,
    with_forecast,
    with_prediction,
)
from airshed.operators.envelopes import extract_observations
from airshed.operators.joins import anti_join
from airshed.operators.ranks import unpivot_columns, rank_values
from airshed.operators.series import (
    distinct_rows,
    history_points,
    latest,
    plausible_points,
)
from airshed.operators.timeline import join_per_second, lookup_nearest_future
from airshed.schema import FEATURES
from airshed.sources.tables import create_literal_df
from airshed.sources.workspace import materialize

OUTCOME_TOLERANCE_SECONDS = 60
DRIFT_BINS = 10


def rmse(predicted: Column, actual: Column) -> Column:
    """Return an aggregate expression for the root mean squared error."""
    return F.sqrt(F.avg(F.pow(predicted - actual, 2)))


def score_history(history: DataFrame, forest: Forest | None) -> DataFrame:
    """Backfill the prediction, forecast, class, labels and residual for every distinct history row."""
    predicted = F.col("pred_aqi")
    actual = F.col("aqi")
    return with_forecast(distinct_rows(history), forest).select(
        "file_id",
        "air_pos",
        "station_id",
        "aqi",
        "pred_aqi",
        as_timestamp(add_forecast_horizon(F.col("time_epoch"))).alias("forecast_time"),
        "forecast_10min",
        residual(predicted, actual).alias("residual"),
        aqi_class(predicted).alias("pred_class"),
        aqi_label(predicted).alias("pred_label"),
        strict_aqi_label(predicted).alias("strict_label"),
        strict_aqi_label(actual).alias("actual_label"),
    )


def error_by_day(history: DataFrame, forest: Forest | None) -> DataFrame:
    """Compute model error metrics against the provider's AQI per station and UTC date."""
    predicted = F.col("pred_aqi")
    actual = F.col("aqi")
    error = residual(predicted, actual)
    return (
        with_prediction(plausible_points(history), forest)
        .groupBy("station_id", utc_date(F.col("time_epoch")).alias("obs_date"))
        .agg(
            F.count("*").alias("points"),
            F.count_if(aqi_class(predicted) == actual).alias("hits"),
            F.avg(error).alias("bias"),
            F.avg(F.abs(error)).alias("mae"),
            rmse(predicted, actual).alias("rmse"),
            F.max(F.abs(error)).alias("worst_error"),
        )
    )


def confusion_matrix(history: DataFrame, forest: Forest | None) -> DataFrame:
    """Compute the confusion matrix of actual and predicted labels, including pairs with a zero count."""
    labelled = with_prediction(plausible_points(history), forest).select(
        aqi_label(F.col("aqi")).alias("actual_label"),
        aqi_label(F.col("pred_aqi")).alias("pred_label"),
        F.lit(1).alias("points"),
    )
    labels = [*AQI_LABELS.values(), UNKNOWN_LABEL]
    zero_counts = create_literal_df(
        history.sparkSession, labelled.schema, itertools.product(labels, labels, [0])
    )
    cells = (
        labelled.union(zero_counts)
        .groupBy("actual_label", "pred_label")
        .agg(F.sum("points").alias("points"))
    )
    return cells.withColumns(
        {
            name: F.try_divide(
                "points", F.sum("points").over(Window.partitionBy(label_col))
            )
            for name, label_col in (
                ("share_of_actual", "actual_label"),
                ("share_of_predicted", "pred_label"),
            )
        }
    )


def with_outcome(points: DataFrame) -> DataFrame:
    """Add `outcome_file_id`, `outcome_epoch` and `outcome_aqi` from the station's reading ten minutes later.

    The outcome is the nearest point within one minute of the target time, or null if there is none. Ties are
    broken by earliest time, then lowest `file_id`.
    """
    per_second = points.groupBy("station_id", "time_epoch").agg(
        F.min("file_id").alias("outcome_file_id"),
        F.min_by("aqi", "file_id").alias("outcome_aqi"),
    )
    outcome = F.struct(
        "outcome_file_id", F.col("time_epoch").alias("outcome_epoch"), "outcome_aqi"
    )
    outcomes = lookup_nearest_future(
        per_second,
        outcome,
        FORECAST_MINUTES * SECONDS_PER_MINUTE,
        OUTCOME_TOLERANCE_SECONDS,
    )
    matched = outcomes.filter(F.col("nearest").isNotNull()).select(
        "station_id", "time_epoch", "nearest.*"
    )
    return join_per_second(points, matched, "left")


def backtest(history: DataFrame, forest: Forest | None) -> DataFrame:
    """Compute each point's forecast error alongside the error of a persistence (no change) baseline."""
    # Score before joining so the join shuffles one forecast column instead of all the features.
    return with_outcome(with_forecast(plausible_points(history), forest)).select(
        "file_id",
        "station_id",
        "time_epoch",
        "forecast_10min",
        "outcome_file_id",
        "outcome_aqi",
        (F.col("forecast_10min") - F.col("outcome_aqi")).alias("forecast_error"),
        (F.col("aqi") - F.col("outcome_aqi")).alias("persistence_error"),
    )


def compare_models(
    history: DataFrame, main_forest: Forest | None, small_forest: Forest | None
) -> DataFrame:
    """Compare two models on the same points per station, to show where the larger model justifies its cost."""
    scored = plausible_points(history).select(
        "station_id",
        "aqi",
        prediction(main_forest).alias("main"),
        prediction(small_forest).alias("small"),
    )
    main_class = aqi_class(F.col("main"))
    small_class = aqi_class(F.col("small"))
    actual = F.col("aqi")
    classes_differ = main_class != small_class
    station_metrics = scored.groupBy("station_id").agg(
        F.count("*").alias("points"),
        rmse(F.col("main"), actual).alias("rmse_main"),
        rmse(F.col("small"), actual).alias("rmse_small"),
        F.count_if(classes_differ).alias("disagreements"),
        F.count_if(classes_differ & (main_class == actual)).alias("only_main_right"),
        F.count_if(classes_differ & (small_class == actual)).alias("only_small_right"),
    )
    margin = F.col("only_main_right") - F.col("only_small_right")
    return station_metrics.withColumn(
        "winner", F.when(margin > 0, "main").when(margin < 0, "small").otherwise("tie")
    )


def feature_drift(history: DataFrame, files: DataFrame) -> DataFrame:
    """Measure each feature's drift between the history and newly landed files, as a retraining signal.

    Drift is the population stability index (PSI) over the history's exact deciles. A value's bin is derived from
    the number of history rows below it, so ranking both datasets together avoids computing bin edges.
    """
    new_rows = anti_join(extract_observations(files), history, ["file_id"])
    rows = distinct_rows(history).withColumn("is_new", F.lit(False))
    rows = rows.unionByName(new_rows.withColumn("is_new", F.lit(True))).filter(
        is_plausible()
    )
    counts = (
        unpivot_columns(rows, ["is_new"], FEATURES, "feature")
        .groupBy("feature", "value")
        .agg(
            F.count_if(~F.col("is_new")).alias("count"),
            F.count_if("is_new").alias("new"),
        )
    )
    decile = F.expr(
        f"least({DRIFT_BINS} * (last_rank - count) DIV greatest(total, 1), {DRIFT_BINS - 1})"
    )
    binned = rank_values(materialize(counts), ["feature"]).select(
        "feature", decile.alias("bin"), F.col("count").alias("baseline"), "new"
    )
    all_bins = itertools.product(FEATURES, range(DRIFT_BINS), [0], [0])
    count_cols = ("baseline", "new")
    bins = (
        binned.union(create_literal_df(history.sparkSession, binned.schema, all_bins))
        .groupBy("feature", "bin")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .withColumns(
            {
                f"{name}_rows": F.sum(name).over(Window.partitionBy("feature"))
                for name in count_cols
            }
        )
    )
    # Add a pseudocount of 0.5 to every bin so the PSI stays finite when a bin is empty.
    baseline_share, new_share = (
        (F.col(name) + 0.5) / (F.col(f"{name}_rows") + DRIFT_BINS / 2)
        for name in count_cols
    )
    psi = F.sum((new_share - baseline_share) * F.ln(new_share / baseline_share))
    return bins.groupBy("feature", "baseline_rows", "new_rows").agg(
        F.when(F.least("baseline_rows", "new_rows") > 0, psi).alias("psi")
    )


def explain_latest(history: DataFrame, forest: Forest) -> DataFrame:
    """Compute feature contributions to each station's latest prediction, relative to the base value."""
    points = with_prediction(latest(history_points(history)), forest)
    per_feature = F.arrays_zip(
        F.lit(list(forest.features)).alias("feature"),
        F.array(*as_doubles(forest.features)).alias("feature_value"),
        "contribution",
    )
    return (
        points.withColumn("contribution", contributions(forest))
        .select("station_id", "file_id", "pred_aqi", F.inline(per_feature))
        .withColumn("base_value", F.lit(forest.base_value))
        .select(
            "station_id",
            "feature",
            "file_id",
            "feature_value",
            "contribution",
            "base_value",
            "pred_aqi",
        )
    )
