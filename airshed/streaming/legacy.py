"""Streaming version of the legacy all-in-one monitor."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType

from airshed.functions.validity import has_finite_features
from airshed.jobs import legacy
from airshed.models.scoring import Model
from airshed.models.store import load_model
from airshed.operators.series import first_row_per_file
from airshed.schema import (
    LANDED_FILES_SCHEMA,
    LEGACY_WRITES_SCHEMA,
    READING,
    extend_struct,
)
from airshed.sources.folders import HadoopPath, create_file_stream_reader
from airshed.sources.landing import capture_file_changes
from airshed.sources.tables import append_once, read_parquet
from airshed.sources.workspace import materialize
from airshed.streaming.runner import append_to_table, for_each_batch, run_periodically

LEGACY_REFRESH_SECONDS = 15

MONITORED_HISTORY_SCHEMA = extend_struct(
    legacy.LEGACY_HISTORY, trained_on=BooleanType()
)


def score_writes(
    writes: DataFrame, model: Model | None, history_path: str, drain: bool = False
) -> StreamingQuery:
    """Score each incoming write's point, using the provider timestamp, and append it to a history table once."""
    scored_df = legacy.score(legacy.parse_legacy_points(writes), model)
    return append_to_table(
        scored_df, history_path, drain, every_seconds=LEGACY_REFRESH_SECONDS
    )


def monitor(writes: DataFrame, folder: str, drain: bool = False) -> StreamingQuery:
    """Fit a `model` once on the stations' first files, then score each micro-batch into a `history` table.

    Both are stored under `folder`. Files are buffered in a table until a station's first file yields a training row.
    The micro-batch that fits the model also scores the buffered files and flags training files with `trained_on`.
    """
    spark = writes.sparkSession
    model_path = f"{folder}/model"
    pending_path = f"{folder}/waiting"

    def write_batch(batch_df: DataFrame, load_id: str) -> bool:
        files = legacy.get_current_files(batch_df)
        model = load_model(spark, model_path)
        training_df = files.select("write_id").limit(0)
        if (
            model is None
            or HadoopPath(spark, f"{pending_path}/load={load_id}").exists()
        ):
            append_once(files, pending_path, load_id)
            files = read_parquet(spark, pending_path, LEGACY_WRITES_SCHEMA)
            training_df = materialize(
                legacy.get_cold_start_rows(files).filter("is_first_file")
            )
            model = model or legacy.fit_cold_start(training_df, model_path)
        if model is not None:
            valid_df = legacy.parse_legacy_rows(files).filter(has_finite_features())
            points = first_row_per_file(
                valid_df, ["station_id", "file_name", *READING], file_id="write_id"
            )
            training_flags = training_df.select(
                "write_id", F.lit(True).alias("trained_on")
            ).distinct()
            points = points.join(training_flags, "write_id", "left").fillna(
                {"trained_on": False}
            )
            append_once(legacy.score(points, model), f"{folder}/history", load_id)
        return True

    return for_each_batch(
        writes, f"{folder}/history", drain, write_batch, LEGACY_REFRESH_SECONDS
    )


def monitor_folder(
    spark: SparkSession,
    landing_folder: str,
    folder: str,
    station_id: int = 0,
    drain: bool = False,
) -> StreamingQuery:
    """Run `monitor` on a landing folder, which may initially be empty.

    Spark's file source reads each path only once and would miss overwrites. Instead, each refresh captures new
    and overwritten files in a `writes` table under `folder`, which the monitor then consumes.
    """
    writes_path = f"{folder}/writes"

    def refresh() -> None:
        capture_file_changes(spark, landing_folder, writes_path, station_id)
        writes = (
            create_file_stream_reader(spark, at_once=True)
            .schema(LANDED_FILES_SCHEMA)
            .parquet(writes_path)
        )
        monitor(
            writes.withColumnRenamed("file_id", "write_id"), folder, drain=True
        ).awaitTermination()

    return run_periodically(spark, drain, refresh, LEGACY_REFRESH_SECONDS)
