"""Check that `land` output, regardless of file count, gives the same results as the poller's file-per-poll layout."""

import json
import os

import pytest

from airshed import cli
from airshed.jobs import dashboard, legacy, quality
from airshed.operators.responses import assemble_envelopes
from airshed.sources import dataset
from airshed.sources.landing import read_landing_folder, write_landing_folder
from airshed.streaming.alerts import read_alerts
from tests.comparing import assert_same_rows


def layouts(envelopes, root):
    """Write the envelopes as one file per poll, a single file and eight files, and return the three folder paths."""
    for (line,) in envelopes.select("envelope").collect():
        record = json.loads(line)
        sort_key = record.get("timestamp", record.get("sequence_no"))
        path = (
            root
            / "poller"
            / str(record["poll_id"])
            / f"poll_{str(sort_key).rjust(10, '0')}.json"
        )
        path.parent.mkdir(parents=True)
        path.write_text(json.dumps(record))
        os.utime(path, (sort_key, sort_key))
    for num_files in (1, 8):
        write_landing_folder(
            envelopes.repartition(num_files), str(root / f"{num_files}_files")
        )
    return [str(root / name) for name in ("poller", "1_files", "8_files")]


def assert_all_agree(results):
    expected, *others = (result.toArrow() for result in results)
    assert expected.num_rows > 0
    for actual in others:
        assert_same_rows(actual, expected)


@pytest.fixture(scope="module")
def folders(spark, awkward_tables, tmp_path_factory):
    return layouts(
        assemble_envelopes(*dataset.read_request_logs(spark, awkward_tables)),
        tmp_path_factory.mktemp("layouts"),
    )


def test_latest_poll_is_selected_in_every_layout(spark, folders):
    assert_all_agree(
        dashboard.score_latest_files(read_landing_folder(spark, folder), None)
        for folder in folders
    )


def test_scan_and_quarantine_match_across_layouts(spark, folders):
    assert_all_agree(cli.scan(spark, folder, 0) for folder in folders)
    files = {
        folder: read_landing_folder(spark, folder, "*", whole_files=True)
        for folder in folders
    }
    assert_all_agree(
        quality.quarantine_files(files[folder], f"{folder}_aside").drop("content")
        for folder in folders
    )


def test_alerts_follow_poll_order_across_micro_batches(spark, folders, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        "airshed.sources.folders._BATCH_BYTES_PER_CORE", 30_000 // cores
    )
    for folder in folders:
        cli.alert(spark, folder, f"{folder}_alerts", 0, drain=True)
    assert_all_agree(read_alerts(spark, f"{folder}_alerts") for folder in folders)


def test_legacy_monitor_history_matches_across_layouts(spark, awkward_tables, tmp_path):
    logs = (
        log.filter("poll_id < 60")
        for log in dataset.read_request_logs(spark, awkward_tables)
    )
    legacy.land(*logs, str(tmp_path / "landed"))
    envelopes = read_landing_folder(spark, str(tmp_path / "landed")).withColumnRenamed(
        "content", "envelope"
    )
    folders = layouts(envelopes, tmp_path)
    for folder in folders:
        cli.monitor(spark, folder, f"{folder}_monitor", 0, drain=True)
    assert_all_agree(
        spark.read.parquet(f"{folder}_monitor/history").dropna() for folder in folders
    )
