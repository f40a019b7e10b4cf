"""Table maintenance plans: appends, merges and compaction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from airshed.jobs import ingest, maintenance
from airshed.operators.envelopes import extract_observations
from airshed.operators.series import distinct_rows
from airshed.schema import OBSERVATIONS_SCHEMA, extend_struct
from airshed.sources.dataset import history, landed_files
from airshed.sources.tables import read_parquet
from airshed.sources.workspace import scratch_path


def append_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-station growth of a history copy when the append-only collector runs twice, as after a restart."""
    path = scratch_path(spark, "history")
    files_df = landed_files(spark, data_dir)
    ingest.append_history(history(spark, data_dir), path)
    # A DataFrame's file listing is fixed when it is created, so later appends do not affect it.
    snapshots = [ingest.read_history(spark, path)]
    for _ in range(2):
        ingest.collect(files_df, path)
        snapshots.append(ingest.read_history(spark, path))
    return maintenance.measure_history_growth(*snapshots)


def merge_new_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landed files into the deduplicated history; `inserted` flags the new rows."""
    path = scratch_path(spark, "history")
    distinct_rows(history(spark, data_dir)).withColumn(
        "inserted", F.lit(False)
    ).write.parquet(path)
    ingest.append_new_rows(
        extract_observations(landed_files(spark, data_dir)).withColumn(
            "inserted", F.lit(True)
        ),
        path,
    )
    return read_parquet(
        spark, path, extend_struct(OBSERVATIONS_SCHEMA, inserted=BooleanType())
    )


def compact_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the history and rewrite it partitioned by date."""
    path = scratch_path(spark, "history")
    maintenance.compact_history(history(spark, data_dir), path)
    return read_parquet(spark, path, maintenance.COMPACTED_HISTORY)


def upsert_station_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each station's latest reading from the history, then upsert newer readings from the landed files."""
    current_readings = maintenance.CurrentReadings(
        spark, scratch_path(spark, "current_readings")
    )
    current_readings.start(history(spark, data_dir))
    current_readings.apply(landed_files(spark, data_dir))
    return current_readings.read()


def refresh_hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly summary from the history, then refresh it with the landed files."""
    summary = maintenance.HourlySummary(
        history(spark, data_dir), scratch_path(spark, "hourly_summary")
    )
    summary.start()
    summary.refresh(landed_files(spark, data_dir))
    return summary.read()
