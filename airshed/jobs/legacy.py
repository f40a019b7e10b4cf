"""Jobs for the legacy all-in-one poller.

Legacy envelopes have no timestamp, so readings use the provider's timestamp, which is not monotonic. They are
ordered by a counter in the file name instead. The counter resets when the poller restarts, so new files
then overwrite existing files with the same name.
"""

import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from airshed.functions.aqi import aqi_class, aqi_display, residual
from airshed.functions.clock import as_timestamp, utc_date
from airshed.functions.formatting import (
    LEGACY_CARD_DECIMALS,
    format_fixed_decimals,
    format_metrics,
)
from airshed.functions.validity import has_finite_features
from airshed.jobs.dashboard import unpivot_series
from airshed.models.forest import SMALL_FOREST
from airshed.models.scoring import Model, with_prediction
from airshed.models.training import train_forest
from airshed.operators.envelopes import (
    PROVIDER_TIME_FIELD,
    first_complete_row,
    flatten,
    parse_envelopes,
)
from airshed.operators.joins import anti_join
from airshed.operators.responses import (
    assemble_legacy_envelopes,
    union_endpoint_logs,
    prepend_json_fields,
)
from airshed.operators.series import first_row_per_file, latest
from airshed.operators.slices import RangeSlices
from airshed.schema import (
    DOUBLE,
    INT,
    LEGACY_ENVELOPE_SCHEMA,
    LONG,
    MEASUREMENTS,
    READING,
    READING_TYPES,
    STRING,
    TIMESTAMP,
    make_struct,
)
from airshed.sources.folders import HadoopPath
from airshed.sources.landing import (
    read_landed_polls,
    read_landing_folder,
    write_landing_folder,
)
from airshed.sources.tables import UpsertTable, read_parquet
from airshed.sources.workspace import materialize, scratch_path

# The legacy dashboard hides a station until it has enough points to draw a line.
MIN_POINTS = 2

# Maps each legend label in the legacy dashboard's two charts to its source column.
LEGACY_SERIES = {
    "Temp (°C)": "temp",
    "Humidity (%)": "humidity",
    "Wind Speed (m/s)": "wind_speed",
    "AQI": "aqi",
    "Predicted AQI": "prediction_int",
}

LEGACY_HISTORY = make_struct(
    station_id=LONG,
    file_name=STRING,
    write_id=LONG,
    **READING_TYPES,
    prediction=DOUBLE,
    prediction_int=INT,
    time=TIMESTAMP,
)

MONITOR_HISTORY = make_struct(
    write_id=LONG,
    station_id=LONG,
    time_epoch=LONG,
    aqi=INT,
    is_first_file=BooleanType(),
    prediction=DOUBLE,
    prediction_int=INT,
)

_FILE_KEY = ("station_id", "file_name")
_WRITE_ORDER = ("modified_at", "write_id")
_NAME_ORDER = ("file_name", "write_id")


def land(weather: DataFrame, air: DataFrame, folder: str) -> DataFrame:
    """Write one envelope per poll, including failed polls, to the landing folder and return the envelopes.

    Each line has the poll ID, station ID and sequence number before the weather and air payloads. Previously landed
    polls are skipped. Sequence numbers start at 0 for each station and continue across runs.
    """
    polls = assemble_legacy_envelopes(weather, air)
    landed_polls = read_landed_polls(weather.sparkSession, folder)
    # Sort only the keys to assign sequence numbers, so the paired response bodies are not shuffled again.
    keys = anti_join(
        polls.select("poll_id", "station_id", "poll_epoch"), landed_polls, ["poll_id"]
    )
    slices = RangeSlices(
        union_endpoint_logs(weather, air), ["station_id"], ["poll_epoch", "poll_id"]
    )
    max_sequence_numbers = landed_polls.groupBy("station_id").agg(
        F.max("sequence_no").alias("last_no")
    )
    keys = slices.running_total(
        slices.join(keys, max_sequence_numbers, "left"), F.lit(1), "nth"
    )
    sequence_numbers = keys.selectExpr(
        "poll_id", "coalesce(last_no, -1) + nth AS sequence_no"
    )
    envelopes = materialize(
        polls.join(sequence_numbers.hint("merge"), "poll_id").select(
            "poll_id",
            "station_id",
            "sequence_no",
            "weather_failed",
            "air_failed",
            "envelope",
        )
    )
    id_fields = {name: F.col(name) for name in ("poll_id", "station_id", "sequence_no")}
    json_lines = envelopes.withColumn(
        "envelope", prepend_json_fields(F.col("envelope"), **id_fields)
    )
    write_landing_folder(json_lines, folder)
    return envelopes


def get_current_files(writes: DataFrame) -> DataFrame:
    """Return the latest write for each station and file name."""
    return latest(writes, _FILE_KEY, _WRITE_ORDER)


def parse_legacy_rows(files: DataFrame) -> DataFrame:
    """Parse all complete rows from the files, keeping the file-level columns."""
    return flatten(parse_envelopes(files, LEGACY_ENVELOPE_SCHEMA), PROVIDER_TIME_FIELD)


def parse_legacy_points(files: DataFrame) -> DataFrame:
    """Parse the first complete row from each file."""
    points = first_complete_row(
        parse_envelopes(files, LEGACY_ENVELOPE_SCHEMA), PROVIDER_TIME_FIELD
    )
    return points.select("station_id", "file_name", "write_id", *READING)


def get_numbered_points(writes: DataFrame, min_points: int = MIN_POINTS) -> DataFrame:
    """Return points for stations with at least `min_points`, with a 1-based `point_no` ordered by file name."""
    return _number_points(
        materialize(parse_legacy_points(get_current_files(writes))), min_points
    )


def get_first_and_last_files(writes: DataFrame) -> DataFrame:
    """Return each station's training file (first by name) and scoring file (last by name).

    After a counter reset, the last file by name is no longer the most recent, and `last_is_stale` is true.
    """
    file_bounds = (
        get_current_files(writes.drop("content"))
        .groupBy("station_id")
        .agg(
            F.count("*").alias("files"),
            F.min("file_name").alias("first_name"),
            F.min_by("write_id", "file_name").alias("first_write_id"),
            F.max("file_name").alias("last_name"),
            F.max_by("write_id", "file_name").alias("last_write_id"),
            F.max_by("write_id", F.struct(*_WRITE_ORDER)).alias("newest_write_id"),
        )
    )
    return file_bounds.withColumn(
        "last_is_stale", F.col("last_write_id") != F.col("newest_write_id")
    )


def get_cold_start_rows(writes: DataFrame) -> DataFrame:
    """Return complete, finite rows from the current files; `is_first_file` flags each station's first file by name."""
    slices = RangeSlices(writes, ["station_id"], ["file_name"])
    files = slices.extremes(
        get_current_files(writes), F.col("file_name"), "first_name", "last_name"
    )
    is_first_file = (F.col("file_name") == F.col("first_name")).alias("is_first_file")
    rows = parse_legacy_rows(files).filter(has_finite_features())
    return rows.select("write_id", "air_pos", "station_id", is_first_file, *READING)


def fit_cold_start(rows: DataFrame, model_path: str) -> PipelineModel | None:
    """Fit and save a small forest on the first-file rows from `get_cold_start_rows`."""
    return train_forest(rows.filter("is_first_file"), model_path, SMALL_FOREST)


def run_cold_start_monitor(
    writes: DataFrame, model_path: str, history_path: str
) -> None:
    """Fit one small forest on the stations' first files and append one scored point per file to the history table.

    This provides predictions from the first poll, before any training history exists. Predictions are null if
    none of the first files has a usable row.
    """
    rows = materialize(get_cold_start_rows(writes))
    points = first_row_per_file(
        rows, ["station_id", "is_first_file", *READING], file_id="write_id"
    )
    scored = score(points, fit_cold_start(rows, model_path))
    scored.select(*MONITOR_HISTORY.names).write.mode("append").parquet(history_path)


def score(points: DataFrame, model: Model | None) -> DataFrame:
    """Add the `prediction`, `prediction_int` and `time` columns stored in the legacy dashboard's history."""
    return with_prediction(points, model, "prediction").withColumns(
        {
            "prediction_int": aqi_class(F.col("prediction")),
            "time": as_timestamp("time_epoch"),
        }
    )


def score_folder(
    spark: SparkSession,
    folder: str,
    model: Model | None,
    history_path: str,
    station_id: int = 0,
) -> None:
    """Score and append the landing folder's points that are not yet in the history table."""
    writes = read_landing_folder(spark, folder, "*", station_id).withColumnRenamed(
        "file_id", "write_id"
    )
    new_points = anti_join(
        parse_legacy_points(writes),
        read_parquet(spark, history_path, LEGACY_HISTORY),
        ["write_id"],
    )
    score(new_points, model).write.mode("append").parquet(history_path)


def snapshot(writes: DataFrame, model: Model | None) -> DataFrame:
    """Build the `cards` view from the current files, scoring only each station's last point."""
    return _format_cards(
        with_prediction(
            _get_last_points(parse_legacy_points(get_current_files(writes))),
            model,
            "prediction",
        )
    )


def cards(scored: DataFrame) -> DataFrame:
    """Format each station's last scored point by file name, and its residual, as legacy dashboard cards."""
    return _format_cards(_get_last_points(scored, "prediction"))


def trends(writes: DataFrame, model: Model | None) -> DataFrame:
    """Build the `lines` view from the current files, parsing and scoring them only once."""
    return lines(
        materialize(score(parse_legacy_points(get_current_files(writes)), model))
    )


def lines(scored: DataFrame) -> DataFrame:
    """Unpivot points into the legacy chart series: three weather metrics and the reported and predicted AQI class."""
    return unpivot_series(
        _number_points(scored, MIN_POINTS),
        "write_id",
        ["station_id", "point_no", "time"],
        LEGACY_SERIES,
    )


def overview(scored: DataFrame) -> DataFrame:
    """Build the legacy dashboard table: one row per point with its file counter, and `delta` on each station's last."""
    points = _number_points(scored, MIN_POINTS).withColumn(
        "delta", residual(F.col("prediction"), F.col("aqi"))
    )
    return points.select(
        "station_id",
        F.regexp_substr("file_name", F.lit("[0-9]+"))
        .try_cast("bigint")
        .alias("sequence_no"),
        *(
            "time",
            "temp",
            "humidity",
            "wind_speed",
            "aqi",
            "prediction",
            "prediction_int",
        ),
        F.when(
            F.col("point_no") == F.col("points"),
            format_fixed_decimals("delta", 1, signed=True),
        ).alias("delta"),
    )


# Legacy dashboard views built from a persisted scored history.
VIEWS = {"legacy-overview": overview, "legacy-cards": cards, "legacy-charts": lines}


def _number_points(points: DataFrame, min_points: int) -> DataFrame:
    numbered = RangeSlices(points, ["station_id"], _NAME_ORDER).running_total(
        points, F.lit(1), "point_no", total="points"
    )
    return numbered.filter(F.col("points") >= min_points)


def _get_last_points(points: DataFrame, *extra_cols: str) -> DataFrame:
    last_point = F.max_by(
        F.struct("write_id", *MEASUREMENTS, *extra_cols), F.struct(*_NAME_ORDER)
    )
    stations = points.groupBy("station_id").agg(
        F.count("*").alias("points"), last_point.alias("last")
    )
    return stations.filter(F.col("points") >= MIN_POINTS).select("station_id", "last.*")


def _format_cards(last_points: DataFrame) -> DataFrame:
    return last_points.withColumn(
        "delta", residual(F.col("prediction"), F.col("aqi"))
    ).select(
        "station_id",
        "write_id",
        aqi_display(F.col("aqi")).alias("current_aqi"),
        aqi_display(F.col("prediction")).alias("predicted_aqi"),
        format_fixed_decimals("delta", 1, signed=True).alias("delta"),
        *format_metrics(LEGACY_CARD_DECIMALS),
    )


class FolderMirror:
    """A persisted table that mirrors the poller's folders and counts how often each file was overwritten."""

    _SCHEMA = make_struct(
        station_id=LONG,
        file_name=STRING,
        write_id=LONG,
        modified_at=TIMESTAMP,
        content=STRING,
        first_written_at=TIMESTAMP,
        overwritten=LONG,
    )

    def __init__(self, spark: SparkSession, path: str):
        self._table = UpsertTable(spark, path, self._SCHEMA, self._keep_last_write)

    def load_day(self, writes: DataFrame, day: datetime.date) -> None:
        """Upsert the writes for one completed UTC day. Loads are idempotent and can run in any order."""
        start = datetime.datetime.combine(day, datetime.time(), datetime.UTC)
        modified_at = F.col("modified_at")
        daily_writes = writes.filter(
            (modified_at >= start) & (modified_at < start + datetime.timedelta(days=1))
        )
        files = daily_writes.withColumns(
            {"first_written_at": modified_at, "overwritten": F.lit(0)}
        )
        self._table.upsert(files, day.isoformat())

    def load_all(self, writes: DataFrame) -> None:
        """Upsert the writes day by day, staging them in daily partitions so each load reads only its own."""
        spark = writes.sparkSession
        staging_dir = HadoopPath(spark, scratch_path(spark, "days"))
        writes.withColumn(
            "day", utc_date(F.unix_seconds("modified_at"))
        ).write.partitionBy("day").parquet(staging_dir.path)
        for partition in staging_dir.names():
            day = datetime.date.fromisoformat(partition.removeprefix("day="))
            self.load_day(
                read_parquet(spark, (staging_dir / partition).path, writes.schema), day
            )

    def read(self) -> DataFrame:
        """Return one row per station and file name."""
        return self._table.read()

    @staticmethod
    def _keep_last_write(files: DataFrame) -> DataFrame:
        merged = files.groupBy(*_FILE_KEY).agg(
            F.max_by(F.struct(*_WRITE_ORDER, "content"), F.struct(*_WRITE_ORDER)).alias(
                "last"
            ),
            F.min("first_written_at").alias("first_written_at"),
            (F.sum("overwritten") + F.count("*") - 1).alias("overwritten"),
        )
        return merged.select("*", "last.*")
