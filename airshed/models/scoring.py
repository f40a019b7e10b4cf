"""Batch and streaming model scoring. Scoring is stateless and needs no shuffle.

Forests are evaluated on Arrow batches, whether they come from a node table or a trained pipeline. MLlib, which
scores row by row, handles small pipelines and those that cannot be represented as a `Forest`.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.clock import FORECAST_MINUTES, as_timestamp, add_forecast_horizon
from airshed.functions.validity import all_present
from airshed.models.forest import Forest
from airshed.models.store import as_forest
from airshed.schema import POLLUTANTS

Model = PipelineModel | Forest

# Pipelines up to this size are scored in the JVM to avoid serializing rows to Python.
_MAX_MLLIB_NODES = 2_000


def get_feature_names(model: Model) -> tuple[str, ...]:
    """Return the model's input column names, in order."""
    return (
        model.features
        if isinstance(model, Forest)
        else tuple(model.stages[0].getInputCols())
    )


def feature_matrix(columns: Sequence[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    """Stack Arrow columns into a matrix of doubles with one row per input row."""
    return np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in columns]
    ).astype(float, copy=False)


def prediction(forest: Forest | None) -> Column:
    """Return the unrounded prediction column, which is null if there is no forest or a feature is null or NaN."""
    if forest is None:
        return F.lit(None).cast("double")

    @F.arrow_udf("double")
    def predict_aqi(*columns: pa.Array) -> pa.Array:
        matrix = feature_matrix(columns)
        return pa.array(forest.predict(matrix), mask=np.isnan(matrix).any(axis=1))

    return predict_aqi(*(F.col(name).cast("double") for name in forest.features))


def contributions(forest: Forest) -> Column:
    """Return an array column of feature contributions relative to the base value, in the forest's feature order."""

    @F.arrow_udf("array<double>")
    def explain_aqi(*columns: pa.Array) -> pa.Array:
        attributions = forest.contributions(feature_matrix(columns))
        return pa.ListArray.from_arrays(
            np.arange(0, attributions.size + 1, len(columns)), attributions.ravel()
        )

    return explain_aqi(*forest.features)


def with_prediction(
    df: DataFrame, model: Model | None, output_col: str = "pred_aqi"
) -> DataFrame:
    """Add the current-time prediction, which is null if there is no model or a feature is null or NaN."""
    if (
        isinstance(model, PipelineModel)
        and getattr(model.stages[-1], "totalNumNodes", 0) > _MAX_MLLIB_NODES
    ):
        model = as_forest(model) or model
    if not isinstance(model, PipelineModel):
        return df.withColumn(output_col, prediction(model))
    # The pipeline rejects missing features and adds columns, so score a zero-filled copy and keep the row in a struct.
    features = get_feature_names(model)
    imputed_exprs = (
        f"nanvl(zeroifnull(double({feature})), 0D) AS {feature}" for feature in features
    )
    scored_df = model.transform(
        df.selectExpr(
            "struct(*) AS given", f"{all_present(features)} AS is_whole", *imputed_exprs
        )
    )
    return scored_df.select(
        "given.*",
        F.when(F.col("is_whole"), F.col(model.stages[-1].getPredictionCol())).alias(
            output_col
        ),
    )


def sort_for_scoring(df: DataFrame) -> DataFrame:
    """Sort readings within partitions so that adjacent rows follow the same tree paths, which speeds up scoring."""
    # Project the sort key first, since a sort re-evaluates expressions for every comparison.
    keyed_df = df.selectExpr("*", "round(8 * log1p(pm2_5))")
    sort_key = keyed_df.columns[-1]
    return keyed_df.sortWithinPartitions(sort_key, *POLLUTANTS[1:]).drop(sort_key)


def with_forecast(
    df: DataFrame, model: Model | None, minutes: int = FORECAST_MINUTES
) -> DataFrame:
    """Add `pred_aqi` and `forecast_<minutes>min`, the prediction with time advanced and measurements held constant.

    This is a persistence forecast. If time is not a model feature, the two columns are equal and the
    rows are scored only once.
    """
    scored_df = with_prediction(df, model)
    forecast_col = f"forecast_{minutes}min"
    epoch = F.col("time_epoch")
    if model is None or "time_epoch" not in get_feature_names(model):
        return scored_df.withColumn(forecast_col, F.col("pred_aqi"))
    shifted_df = scored_df.withColumns(
        {"_present": epoch, "time_epoch": add_forecast_horizon(epoch, minutes)}
    )
    return (
        with_prediction(shifted_df, model, forecast_col)
        .withColumn("time_epoch", F.col("_present"))
        .drop("_present")
    )


def score_points(points_df: DataFrame, model: Model | None) -> DataFrame:
    """Add the prediction, forecast and `time` columns stored in the dashboard history."""
    return with_forecast(points_df, model).withColumn(
        "time", as_timestamp("time_epoch")
    )
