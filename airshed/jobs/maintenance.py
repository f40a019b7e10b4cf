"""Table maintenance jobs: compaction and incremental updates."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.clock import hour_start, utc_date
from airshed.functions.validity import is_plausible
from airshed.operators.envelopes import extract_points
from airshed.operators.joins import anti_join
from airshed.operators.series import history_points, latest, plausible_points
from airshed.schema import (
    DATED_OBSERVATIONS_SCHEMA,
    DOUBLE,
    INT,
    LONG,
    POINTS_SCHEMA,
    READING,
    ROW_KEY,
    STRING,
    TIME_ORDER,
    TIMESTAMP,
    make_struct,
    extend_struct,
)
from airshed.sources.tables import (
    UpsertTable,
    append_once,
    count_loads,
    read_load,
    read_parquet,
)

COMPACTED_HISTORY = extend_struct(DATED_OBSERVATIONS_SCHEMA, copies=LONG)


def compact_history(history: DataFrame, path: str) -> None:
    """Deduplicate the history and write it to a new table partitioned by UTC date.

    `copies` is the number of input rows for each output row. Rebalancing writes a small partition as one file
    and splits a large partition into evenly sized files.
    """
    value_aggs = [F.first(name).alias(name) for name in ("station_id", *READING)]
    deduplicated = history.groupBy(*ROW_KEY).agg(
        *value_aggs, F.count("*").alias("copies")
    )
    dated = deduplicated.withColumn("obs_date", utc_date(F.col("time_epoch")))
    dated.hint("rebalance", "obs_date").write.partitionBy("obs_date").parquet(path)


def measure_history_growth(
    before: DataFrame, after_one_run: DataFrame, after: DataFrame
) -> DataFrame:
    """Measure per-station row growth across collector runs from three snapshots of the history table."""
    snapshots = [
        df.selectExpr("station_id", f"{index} AS moment", "1 AS copies")
        for index, df in enumerate((before, after_one_run))
    ]
    final_snapshot = (
        after.groupBy("station_id", *ROW_KEY)
        .count()
        .selectExpr("station_id", "2", "count")
    )
    row_counts = [
        F.sum(F.expr(f"if(moment = {index}, copies, 0)")) for index in range(3)
    ]
    return (
        reduce(DataFrame.union, [*snapshots, final_snapshot])
        .groupBy("station_id")
        .agg(
            row_counts[0].alias("rows_before"),
            (row_counts[1] - row_counts[0]).alias("rows_per_run"),
            row_counts[2].alias("rows_after"),
            F.count_if(F.col("moment") == 2).alias("distinct_rows"),
        )
    )


class CurrentReadings:
    """A persisted table of each station's latest point. Late-arriving files never overwrite newer data.

    `outcome` records each row's origin: `kept` from the initial history, `inserted` for a new station, or
    `updated` when it replaced an earlier point.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = UpsertTable(
            spark, path, extend_struct(POINTS_SCHEMA, outcome=STRING), latest
        )

    def start(self, history: DataFrame) -> None:
        """Initialise the table from the history, unless it is already initialised."""
        readings = latest(history_points(history)).withColumn("outcome", F.lit("kept"))
        self._table.upsert(readings, "history", merged=True)

    def apply(self, files: DataFrame) -> None:
        """Upsert each station's latest landed point if it is newer than the stored one."""
        sort_key = F.struct(*TIME_ORDER)
        stored = self.read().select("station_id", sort_key.alias("stored"))
        is_new = F.col("stored").isNull()
        changes = (
            latest(extract_points(files).select(*POINTS_SCHEMA.names))
            .join(stored, "station_id", "left")
            .filter(is_new | (sort_key > F.col("stored")))
            .withColumn("outcome", F.when(is_new, "inserted").otherwise("updated"))
        )
        self._table.upsert(changes, merged=True)

    def read(self) -> DataFrame:
        """Return one row per station."""
        return self._table.read()


class HourlySummary:
    """A persisted aggregate per station and UTC hour, refreshed incrementally from landed files.

    The table stores sums rather than means so new points can be merged into an existing hour. Each refresh first
    records its new points, then upserts them under the same load ID. No point is double-counted, even if a
    refresh is interrupted or retried.
    """

    _AVERAGED = ("temp", "humidity", "pm2_5", "pm10")
    _SCHEMA = make_struct(
        station_id=LONG,
        hour_start=TIMESTAMP,
        points=LONG,
        new_points=LONG,
        **dict.fromkeys(_AVERAGED, DOUBLE),
        max_pm2_5=DOUBLE,
        max_aqi=INT,
    )

    def __init__(self, history: DataFrame, folder: str):
        """Use `history` for the initial load. Later points must be added through `refresh`."""
        self._spark = history.sparkSession
        self._history = history
        self._counted_path = f"{folder}/counted"
        self._hours = UpsertTable(
            self._spark, f"{folder}/hours", self._SCHEMA, self._add_up
        )

    def start(self) -> None:
        """Initialise the summary from the history, unless it is already initialised."""
        self._hours.upsert(
            self._as_hours(plausible_points(self._history), are_new=False), "history"
        )

    def refresh(self, files: DataFrame) -> None:
        """Merge points into the hourly aggregates, skipping files that are in the history or already processed."""
        self._add_recorded_points()
        processed_ids = read_parquet(
            self._spark, self._counted_path, POINTS_SCHEMA
        ).select("file_id")
        known_ids = self._history.select("file_id").union(processed_ids)
        new_points = anti_join(
            extract_points(files).filter(is_plausible()), known_ids, ["file_id"]
        )
        load_id = str(count_loads(self._spark, self._counted_path) + 1)
        append_once(
            new_points.select(*POINTS_SCHEMA.names), self._counted_path, load_id
        )
        self._add_recorded_points()

    def read(self) -> DataFrame:
        """Return the summary. `outcome` is `kept` (history only), `inserted` (new points only) or `updated` (both)."""
        points = F.col("points")
        new_points = F.col("new_points")
        outcome = (
            F.when(new_points == 0, "kept")
            .when(new_points == points, "inserted")
            .otherwise("updated")
        )
        return self._hours.read().select(
            "station_id",
            "hour_start",
            "points",
            *((F.col(name) / points).alias(f"mean_{name}") for name in self._AVERAGED),
            "max_pm2_5",
            "max_aqi",
            outcome.alias("outcome"),
        )

    def _add_recorded_points(self) -> None:
        """Merge the latest recorded load into the hourly aggregates, unless it is already applied."""
        if last_load_id := count_loads(self._spark, self._counted_path):
            points = read_load(
                self._spark, self._counted_path, str(last_load_id), POINTS_SCHEMA
            )
            self._hours.upsert(self._as_hours(points, are_new=True), str(last_load_id))

    @staticmethod
    def _as_hours(points: DataFrame, are_new: bool) -> DataFrame:
        return points.withColumns(
            {
                "hour_start": hour_start(F.col("time_epoch")),
                "points": F.lit(1),
                "new_points": F.lit(int(are_new)),
                "max_pm2_5": F.col("pm2_5"),
                "max_aqi": F.col("aqi"),
            }
        )

    @classmethod
    def _add_up(cls, partial_aggregates: DataFrame) -> DataFrame:
        return partial_aggregates.groupBy("station_id", "hour_start").agg(
            *(
                F.sum(name).alias(name)
                for name in ("points", "new_points", *cls._AVERAGED)
            ),
            *(F.max(name).alias(name) for name in ("max_pm2_5", "max_aqi")),
        )
