"""Test landing folders on disk using synthetic JSON files, some deliberately malformed."""

import json
import math
import os
import shutil

import pytest
from pyspark.sql import functions as F

from airshed.jobs import ingest, legacy, quality
from airshed.operators.envelopes import extract_observations
from airshed.schema import LANDED_FILES_SCHEMA, RESPONSES_SCHEMA
from airshed.sources.landing import read_landing_folder
from tests.made_up import (
    MIDNIGHT_EPOCH,
    make_air_element,
    envelope,
    frame,
    make_response,
    weather_body,
)


@pytest.fixture
def folder(tmp_path):
    files = {
        "good one+ü%.json": json.dumps(envelope(1)) + "\n",
        "station_id=7/two.json": json.dumps(
            envelope(
                2, [make_air_element(o3=None), make_air_element(), make_air_element()]
            )
        ),
        "pretty.json": json.dumps(envelope(3), indent=2),
        "cut.json": json.dumps(envelope(4))[:-2],
        "no bytes ü.json": "",
        "backup.json.bak": json.dumps(envelope(5)),
        "UPPER.JSON": json.dumps(envelope(6)),
    }
    for name, text in files.items():
        path = tmp_path / "landing" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
        os.utime(path, (MIDNIGHT_EPOCH, MIDNIGHT_EPOCH))
    return str(tmp_path / "landing")


def read_landed_envelopes(folder):
    return [
        json.loads(line)
        for path in folder.glob("load=*/*.json")
        for line in path.read_text().splitlines()
    ]


def test_scan_returns_one_row_per_json_file_with_name_and_mtime(spark, folder):
    scanned = ingest.scan(
        read_landing_folder(spark, folder, station_id=3, whole_files=True)
    )
    df = scanned.select(
        "file_name",
        "station_id",
        "is_envelope",
        "air_elements",
        F.unix_seconds("modified_at"),
    )
    assert sorted(map(tuple, df.collect())) == [
        ("cut.json", 3, False, None, MIDNIGHT_EPOCH),
        ("good one+ü%.json", 3, True, 1, MIDNIGHT_EPOCH),
        ("no bytes ü.json", 3, False, None, MIDNIGHT_EPOCH),
        ("pretty.json", 3, False, None, MIDNIGHT_EPOCH),
        ("two.json", 7, True, 3, MIDNIGHT_EPOCH),
    ]


def test_envelope_can_specify_station_and_poll_ids(spark, tmp_path):
    (tmp_path / "named.json").write_text(
        json.dumps(envelope() | {"station_id": 5, "poll_id": -6})
    )
    assert read_landing_folder(spark, str(tmp_path)).select(
        "station_id", "file_id"
    ).collect() == [(5, -6)]


def test_collect_folder_appends_to_existing_history(spark, folder, tmp_path):
    history_path = str(tmp_path / "history")
    for _ in range(2):
        ingest.collect_folder(spark, folder, history_path)
    rows = ingest.read_history(spark, history_path).collect()
    assert sorted((row.time_epoch, row.air_pos) for row in rows) == sorted(
        [(1, 0), (2, 1), (2, 2)] * 2
    )
    assert len({row.file_id for row in rows}) == 2


def test_reingesting_moved_folder_adds_no_duplicates(spark, folder, tmp_path):
    history_path = str(tmp_path / "history")
    moved_folder = shutil.copytree(folder, tmp_path / "moved ü+" / "here")
    for root in (folder, f"file://{moved_folder}/"):
        ingest.append_new_rows(
            extract_observations(read_landing_folder(spark, root)), history_path
        )
    assert ingest.read_history(spark, history_path).count() == 3


@pytest.mark.parametrize("name", ["missing", "without_json"])
def test_nothing_is_read_or_written_when_no_files_match(spark, tmp_path, name):
    (tmp_path / "without_json").mkdir()
    (tmp_path / "without_json" / "notes.txt").write_text(json.dumps(envelope()))
    files = read_landing_folder(spark, str(tmp_path / name), whole_files=True)
    scanned = ingest.scan(files)
    assert scanned.isEmpty()
    assert quality.quarantine_files(files, str(tmp_path / "aside")).isEmpty()
    assert scanned.dtypes == ingest.scan(frame(spark, LANDED_FILES_SCHEMA, [])).dtypes
    ingest.collect_folder(spark, str(tmp_path / name), str(tmp_path / "history"))
    assert not (tmp_path / "history").exists()


def test_quarantine_records_reason_and_content(spark, folder, tmp_path):
    files = read_landing_folder(spark, folder, glob="*", whole_files=True)
    rows = {
        row.file_name: row
        for row in quality.quarantine_files(files, str(tmp_path / "aside")).collect()
    }
    assert {name: row.reason for name, row in rows.items()} == {
        "pretty.json": "malformed",
        "cut.json": "malformed",
        "no bytes ü.json": "empty",
        "backup.json.bak": "wrong_name",
        "UPPER.JSON": "wrong_name",
    }
    assert rows["pretty.json"].content == json.dumps(envelope(3), indent=2)


def test_land_preserves_response_bodies_and_deduplicates_polls(spark, tmp_path):
    body = weather_body(cloudiness=40.0, temp=math.inf) | {
        "name": 'Zü"rich\n',
        "extra": [None, {"big": 10**30}],
    }
    weather = [make_response(1, json.dumps(body, indent=2))] * 2 + [
        make_response(2, "<html>"),
        make_response(3, "{}", status=500),
    ]
    air = frame(
        spark,
        RESPONSES_SCHEMA,
        [make_response(poll_id, {"list": []}) for poll_id in (1, 2, 3, 4)],
    )
    for log_snapshot in (weather[:3], weather, weather):
        ingest.land(frame(spark, RESPONSES_SCHEMA, log_snapshot), air, str(tmp_path))
    records = sorted(
        read_landed_envelopes(tmp_path), key=lambda record: record["poll_id"]
    )
    assert repr(records) == repr(
        [
            {
                "poll_id": 1,
                "station_id": 1,
                "timestamp": MIDNIGHT_EPOCH,
                "weather": body,
                "air": {"list": []},
            },
            {
                "poll_id": 3,
                "station_id": 1,
                "timestamp": MIDNIGHT_EPOCH,
                "weather": {},
                "air": {"list": []},
            },
        ]
    )


def test_legacy_land_writes_failed_polls_with_station_and_sequence_number(
    spark, tmp_path
):
    weather = frame(
        spark,
        RESPONSES_SCHEMA,
        [
            make_response(8, {"a": 1}, poll_epoch=5),
            make_response(9, {"b": 2}, 1, 4, status=203),
        ],
    )
    legacy.land(
        weather,
        frame(spark, RESPONSES_SCHEMA, [make_response(9, {"c": 3})]),
        str(tmp_path),
    )
    assert sorted(
        read_landed_envelopes(tmp_path), key=lambda record: record["sequence_no"]
    ) == [
        {
            "poll_id": 9,
            "station_id": 1,
            "sequence_no": 0,
            "weather": {},
            "air": {"c": 3},
        },
        {
            "poll_id": 8,
            "station_id": 1,
            "sequence_no": 1,
            "weather": {"a": 1},
            "air": {},
        },
    ]


def test_legacy_land_deduplicates_polls_and_continues_sequence(spark, tmp_path):
    for poll_ids in ([8, 9], [8, 9], [7, 8, 9]):
        log = frame(
            spark,
            RESPONSES_SCHEMA,
            (make_response(poll_id, {}) for poll_id in poll_ids),
        )
        legacy.land(log, log, str(tmp_path))
    assert sorted(
        (record["sequence_no"], record["poll_id"])
        for record in read_landed_envelopes(tmp_path)
    ) == [(0, 8), (1, 9), (2, 7)]


def test_land_rerun_does_not_read_existing_envelopes(spark, tmp_path):
    log = frame(spark, RESPONSES_SCHEMA, [make_response(1, {})])
    ingest.land(log, log, str(tmp_path))
    for path in tmp_path.glob("load=*/*.json"):
        path.write_text("")
    ingest.land(log, log, str(tmp_path))
    assert read_landed_envelopes(tmp_path) == []
