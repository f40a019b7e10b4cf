"""Tests that jobs maintaining a persisted table can be safely interrupted and rerun."""

import datetime
import shutil

import pytest

from airshed.jobs import ingest, launcher, legacy, maintenance, quality, tracing
from airshed.models.forest import SMALL_FOREST
from airshed.operators.envelopes import extract_observations
from airshed.plans import legacy_sql, maintenance_sql, quality_sql, steps_sql
from airshed.sources import dataset
from airshed.sources.landing import read_landing_folder
from tests.comparing import assert_same_rows, run_sql
from tests.stopping import stopped_after_write


@pytest.fixture
def history(spark, awkward_tables):
    return dataset.history(spark, awkward_tables)


@pytest.fixture
def files(spark, awkward_tables):
    return dataset.landed_files(spark, awkward_tables)


def test_merge_completes_partial_load_and_is_idempotent(
    spark, awkward_tables, history, files, tmp_path
):
    path = str(tmp_path)
    observations_df = extract_observations(files)
    ingest.append_history(history.distinct(), path)
    for source_df in (
        observations_df.filter("air_pos > 3"),
        observations_df.union(observations_df),
        observations_df,
    ):
        ingest.append_new_rows(source_df, path)
    expected = run_sql(
        maintenance_sql.MERGE_NEW_OBSERVATIONS, awkward_tables
    ).drop_columns("inserted")
    assert_same_rows(ingest.read_history(spark, path).toArrow(), expected)


def test_append_matches_columns_by_name(spark, history, tmp_path):
    ingest.append_history(history.select(*reversed(history.columns)), str(tmp_path))
    assert_same_rows(spark.read.parquet(str(tmp_path)).toArrow(), history.toArrow())


def test_current_readings_upsert_is_idempotent(
    spark, awkward_tables, history, files, tmp_path
):
    for _ in range(2):
        readings = maintenance.CurrentReadings(spark, str(tmp_path))
        readings.start(history)
        readings.apply(files)
    assert_same_rows(
        readings.read().toArrow(),
        run_sql(maintenance_sql.UPSERT_STATION_LATEST, awkward_tables),
    )


@pytest.mark.parametrize("writes", [1, 2])
def test_hourly_summary_does_not_double_count(
    awkward_tables, history, files, tmp_path, writes
):
    summary = maintenance.HourlySummary(history, str(tmp_path))
    summary.start()
    with stopped_after_write(writes):
        summary.refresh(files.filter("file_id % 2 = 0"))
    summary.start()
    for _ in range(2):
        summary.refresh(files)
    assert_same_rows(
        summary.read().toArrow(),
        run_sql(maintenance_sql.REFRESH_HOURLY_SUMMARY, awkward_tables),
    )


def test_folder_mirror_loads_each_day_once_in_any_order(
    spark, awkward_tables, tmp_path
):
    writes_df = dataset.legacy_writes(spark, awkward_tables)
    mirror = legacy.FolderMirror(spark, str(tmp_path))
    with stopped_after_write():
        mirror.load_day(writes_df, datetime.date(2024, 3, 2))
    for _ in range(2):
        mirror.load_all(writes_df)
    assert_same_rows(
        mirror.read().toArrow(),
        run_sql(legacy_sql.UPSERT_LEGACY_FOLDER, awkward_tables),
    )


def test_launcher_rerun_adds_no_duplicates(spark, awkward_tables, tmp_path):
    logs = dataset.read_request_logs(spark, awkward_tables)
    for num_writes in (1, 2):
        with stopped_after_write(num_writes):
            launcher.run_pipeline(*logs, str(tmp_path), SMALL_FOREST)
    assert (
        launcher.run_pipeline(*logs, str(tmp_path), SMALL_FOREST)
        .filter("pred_aqi IS NOT NULL")
        .count()
        > 0
    )
    landed_df = read_landing_folder(spark, str(tmp_path / "landing"))
    assert (
        landed_df.count()
        == run_sql(steps_sql.ASSEMBLE_ENVELOPE, awkward_tables).num_rows
    )
    ingested_df = ingest.read_history(spark, str(tmp_path / "history"))
    assert_same_rows(
        ingested_df.toArrow(), run_sql(steps_sql.STREAM_INGEST, awkward_tables)
    )


def test_compaction_writes_one_self_contained_file_per_date_partition(
    spark, history, tmp_path
):
    maintenance.compact_history(history, str(tmp_path / "compact"))
    partition_dir = tmp_path / "compact" / "obs_date=2024-03-01"
    assert len(list(partition_dir.glob("*.parquet"))) == 1
    expected = history.filter("time_epoch BETWEEN 1709251200 AND 1709337599").distinct()
    assert_same_rows(
        spark.read.parquet(str(partition_dir)).drop("copies").toArrow(),
        expected.toArrow(),
    )


def test_ingestion_continues_after_compaction(
    spark, awkward_tables, history, files, tmp_path
):
    path = str(tmp_path / "compact")
    maintenance.compact_history(history, path)
    ingest.append_new_rows(extract_observations(files), path)
    expected = run_sql(
        maintenance_sql.MERGE_NEW_OBSERVATIONS, awkward_tables
    ).drop_columns("inserted")
    assert_same_rows(ingest.read_history(spark, path).toArrow(), expected)


def test_rejects_batch_append_to_streaming_sink(history, tmp_path):
    (tmp_path / "_spark_metadata").mkdir()
    with pytest.raises(ValueError, match="written by a stream"):
        ingest.append_history(history, str(tmp_path))


def test_every_distinct_row_is_either_clean_or_quarantined(spark, history, tmp_path):
    paths = str(tmp_path / "clean"), str(tmp_path / "quarantine")
    quality.split_by_ranges(history, *paths)
    assert_same_rows(spark.read.parquet(*paths).toArrow(), history.distinct().toArrow())
    assert quality.find_range_violations(spark.read.parquet(paths[0])).isEmpty()


def test_lineage_tracing_is_idempotent_after_relocating_output(
    spark, awkward_tables, tmp_path
):
    logs = dataset.read_request_logs(spark, awkward_tables)
    tracing.trace_poll_lineage(*logs, str(tmp_path / "first"))
    rerun_df = tracing.trace_poll_lineage(
        *logs, str(shutil.copytree(tmp_path / "first", tmp_path / "moved"))
    )
    assert_same_rows(
        rerun_df.toArrow(), run_sql(quality_sql.TRACE_POLLS, awkward_tables)
    )
