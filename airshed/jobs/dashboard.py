"""Dashboard tables for all stations.

The `VIEWS` use the predictions stored in a scored history table, without parsing or rescoring anything.
Functions that take a model score the points on demand instead.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.aqi import aqi_display, aqi_label
from airshed.functions.clock import as_timestamp, add_forecast_horizon
from airshed.functions.formatting import CARD_DECIMALS, format_metrics
from airshed.models.scoring import Model, score_points
from airshed.operators.envelopes import filter_json_files, extract_points
from airshed.operators.joins import join_lookup
from airshed.operators.series import latest, newest_files, recent, join_file_content
from airshed.schema import POINTS_SCHEMA, READING
from airshed.sources.workspace import materialize

SCORE_COLUMNS = ("pred_aqi", "forecast_10min", "time")
_FILE_COLUMNS = ("file_id", "file_name", "modified_at")
_RECENT_COLUMNS = ("station_id", "row_no", "file_id", *READING, *SCORE_COLUMNS)

# Legend label to source column mappings for the two charts.
WEATHER_SERIES = {"Temp": "temp", "Humidity": "humidity"}
FORECAST_SERIES = "Forecast AQI (+10 min)"
AQI_SERIES = {
    "Actual AQI": "aqi",
    "Predicted AQI": "pred_aqi",
    FORECAST_SERIES: "forecast_10min",
}


def score_latest_files(files: DataFrame, model: Model | None) -> DataFrame:
    """Score each station's latest file, with no fallback to an older file if it has no complete row.

    The latest file is selected by name and time alone, so only one file per station is parsed.
    """
    latest_files = join_file_content(
        materialize(newest_files(filter_json_files(files).drop("content"))), files
    )
    return score_points(
        extract_points(latest_files).select("station_id", *_FILE_COLUMNS, *READING),
        model,
    )


def readings(points: DataFrame, model: Model | None) -> DataFrame:
    """Return each point's reported and predicted AQI. Without a model, predictions are null and labeled Unknown."""
    return score_points(points, model).select(
        "file_id",
        "station_id",
        "time",
        aqi_display(F.col("aqi")).alias("current_aqi"),
        "pred_aqi",
        "forecast_10min",
        aqi_label(F.col("pred_aqi")).alias("pred_label"),
    )


def snapshot(points: DataFrame, model: Model | None) -> DataFrame:
    """Build the `cards` view, scoring only each station's latest point."""
    return _format_cards(
        score_points(latest(points.select(*POINTS_SCHEMA.names)), model)
    )


def cards(scored: DataFrame) -> DataFrame:
    """Format each station's latest measurements and its reported, predicted and forecast AQI for display."""
    return _format_cards(latest(scored))


def score_recent_rows(points: DataFrame, model: Model | None) -> DataFrame:
    """Build the `recent_table` view, scoring only the points it includes."""
    return score_points(recent(points), model).select(*_RECENT_COLUMNS)


def recent_table(scored: DataFrame) -> DataFrame:
    """Return each station's latest ten scored points, numbered from oldest to newest."""
    return recent(scored).select(*_RECENT_COLUMNS)


def weather_trend(points: DataFrame) -> DataFrame:
    """Build the weather chart series: raw temperature and humidity at every point."""
    timestamped = points.withColumn("time", as_timestamp("time_epoch"))
    return unpivot_series(
        timestamped, "file_id", ["station_id", "time"], WEATHER_SERIES
    )


def aqi_trend(files: DataFrame, model: Model | None) -> DataFrame:
    """Build the `aqi_lines` view from landed files, parsing and scoring them only once."""
    scored = score_points(extract_points(files), model)
    return aqi_lines(
        materialize(
            scored.select("station_id", "file_id", "time_epoch", *AQI_SERIES.values())
        )
    )


def aqi_lines(scored: DataFrame) -> DataFrame:
    """Build the AQI chart series, with each forecast plotted at its target time.

    `last_time` positions the chart marker between a station's observations and its forecast period.
    """
    epoch = F.col("time_epoch")
    last_epochs = materialize(
        scored.groupBy("station_id").agg(F.max(epoch).alias("last_epoch"))
    )
    points = join_lookup(scored, last_epochs, ["station_id"], ["file_id"])
    plot_epoch = F.when(
        F.col("series") == FORECAST_SERIES, add_forecast_horizon(epoch)
    ).otherwise(epoch)
    return unpivot_series(
        points, "file_id", ["station_id", "time_epoch", "last_epoch"], AQI_SERIES
    ).select(
        "file_id",
        "series",
        "station_id",
        as_timestamp(plot_epoch).alias("time"),
        "value",
        as_timestamp("last_epoch").alias("last_time"),
    )


def overview(scored: DataFrame) -> DataFrame:
    """Build the dashboard as one wide table, with one row per point and the values for both charts.

    Per station, `last_time` is the chart marker, `row_no` numbers recent rows, and the last row has `predicted_card`.
    """
    is_last = F.col("row_no") == F.max("row_no").over(Window.partitionBy("station_id"))
    recent_df = materialize(
        recent(scored.select("station_id", "file_id", "time_epoch")).withColumn(
            "is_last", is_last
        )
    )
    last_times = recent_df.filter("is_last").select(
        "station_id", as_timestamp("time_epoch").alias("last_time")
    )
    points = join_lookup(scored, last_times, ["station_id"], ["file_id"])
    return join_lookup(
        points,
        recent_df.drop("station_id", "time_epoch"),
        ["file_id"],
        ["station_id"],
        "left",
    ).select(
        *(
            "file_id",
            "station_id",
            "model_name",
            "time",
            "temp",
            "humidity",
            *AQI_SERIES.values(),
        ),
        as_timestamp(add_forecast_horizon(F.col("time_epoch"))).alias("forecast_time"),
        "last_time",
        "row_no",
        F.when(F.col("is_last"), aqi_display(F.col("pred_aqi"))).alias(
            "predicted_card"
        ),
    )


def unpivot_series(
    points: DataFrame,
    id_col: str,
    passthrough_cols: Sequence[str],
    series: Mapping[str, str],
) -> DataFrame:
    """Unpivot to one row per point and series for plotting, with the legend label in `series` and a double `value`."""
    series_structs = (
        F.struct(
            F.lit(label).alias("series"), F.col(col_name).cast("double").alias("value")
        )
        for label, col_name in series.items()
    )
    return points.select("*", F.inline(F.array(*series_structs))).select(
        id_col, "series", *passthrough_cols, "value"
    )


def _format_cards(latest_scored: DataFrame) -> DataFrame:
    return latest_scored.select(
        "station_id",
        "file_id",
        "time",
        aqi_display(F.col("aqi")).alias("current_aqi"),
        aqi_display(F.col("pred_aqi")).alias("predicted_aqi"),
        aqi_display(F.col("forecast_10min")).alias("forecast_aqi"),
        *format_metrics(CARD_DECIMALS),
    )


VIEWS = {
    "overview": overview,
    "cards": cards,
    "recent": recent_table,
    "weather": weather_trend,
    "aqi": aqi_lines,
}
