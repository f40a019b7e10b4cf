"""Plans for the legacy monolithic poller and its dashboard."""

from pyspark.sql import DataFrame, SparkSession

from airshed.jobs import legacy
from airshed.models.store import SMALL_MODEL, load_deployed_model
from airshed.sources.dataset import forest_nodes, legacy_writes, read_request_logs
from airshed.sources.tables import read_parquet
from airshed.sources.workspace import scratch_path


def land_legacy_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one sequentially numbered envelope per poll, replacing a failed response with an empty object."""
    return legacy.land(
        *read_request_logs(spark, data_dir), scratch_path(spark, "landing")
    )


def legacy_first_last_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's training and scoring files, and flag whether the scoring file is stale."""
    return legacy.get_first_and_last_files(legacy_writes(spark, data_dir))


def legacy_cold_start_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every file with a small random forest trained only on each station's first file."""
    path = scratch_path(spark, "monitor_history")
    legacy.run_cold_start_monitor(
        legacy_writes(spark, data_dir), scratch_path(spark, "model"), path
    )
    return read_parquet(spark, path, legacy.MONITOR_HISTORY)


def legacy_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy dashboard's metric cards for each station."""
    forest = load_deployed_model(forest_nodes(spark, data_dir), SMALL_MODEL)
    return legacy.snapshot(legacy_writes(spark, data_dir), forest)


def legacy_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy dashboard's five time series for each station."""
    forest = load_deployed_model(forest_nodes(spark, data_dir), SMALL_MODEL)
    return legacy.trends(legacy_writes(spark, data_dir), forest)


def upsert_legacy_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the poller's files into a table in daily batches, counting overwrites per file."""
    mirror = legacy.FolderMirror(spark, scratch_path(spark, "folder_mirror"))
    mirror.load_all(legacy_writes(spark, data_dir))
    return mirror.read()


def legacy_folder_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the legacy dashboard from the request logs via an on-disk landing directory and a scored history table."""
    landing_dir = scratch_path(spark, "landing")
    scored_path = scratch_path(spark, "scored")
    legacy.land(*read_request_logs(spark, data_dir), landing_dir)
    legacy.score_folder(
        spark,
        landing_dir,
        load_deployed_model(forest_nodes(spark, data_dir), SMALL_MODEL),
        scored_path,
    )
    return legacy.overview(read_parquet(spark, scored_path, legacy.LEGACY_HISTORY))
