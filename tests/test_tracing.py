"""Edge-case tests for poll lineage tracing. All responses are synthetic, including the malformed ones."""

import json

import pytest

from airshed.jobs.ingest import append_history
from airshed.jobs.tracing import trace_poll_lineage
from airshed.schema import OBSERVATIONS_SCHEMA, RESPONSES_SCHEMA
from tests.made_up import (
    MIDNIGHT_EPOCH,
    make_air_element,
    frame,
    make_observation,
    make_response,
    weather_body,
)

POOR_AIR = {"list": [None, make_air_element(aqi=5), make_air_element()]}
NO_AIR = {"list": []}


def trace(spark, output_dir, weather, air):
    lineage_df = trace_poll_lineage(
        frame(spark, RESPONSES_SCHEMA, weather),
        frame(spark, RESPONSES_SCHEMA, air),
        str(output_dir),
    )
    return [tuple(row) for row in lineage_df.orderBy("poll_id").collect()]


def test_traces_polls_with_nulls_duplicates_and_extreme_timestamps(spark, tmp_path):
    polls = [
        ({"poll_id": None, "station_id": 2}, POOR_AIR),
        ({"poll_id": 1}, POOR_AIR),
        ({"poll_id": 1}, POOR_AIR),
        ({"poll_id": 2}, NO_AIR),
        ({"poll_id": 3}, None),
        ({"poll_id": 4}, ""),
        ({"poll_id": 5, "station_id": None}, POOR_AIR),
        ({"poll_id": 6, "station_id": 3, "poll_epoch": None}, POOR_AIR),
        (
            {"poll_id": 7, "station_id": 4, "poll_epoch": 1000 * MIDNIGHT_EPOCH},
            POOR_AIR,
        ),
        (
            {"poll_id": 8, "station_id": 4, "poll_epoch": -1000 * MIDNIGHT_EPOCH},
            POOR_AIR,
        ),
    ]
    weather = [make_response(0, weather_body()) | overrides for overrides, _ in polls]
    air = [make_response(0, body) | overrides for overrides, body in polls] + [
        make_response(9, POOR_AIR)
    ]
    assert trace(spark, tmp_path, weather, air) == [
        (None, 2, MIDNIGHT_EPOCH, "bad_body", 0, False, None),
        (1, 1, MIDNIGHT_EPOCH, "collected", 2, False, "raised"),
        (2, 1, MIDNIGHT_EPOCH, "quarantined", 0, True, None),
        (3, 1, MIDNIGHT_EPOCH, "bad_body", 0, False, None),
        (4, 1, MIDNIGHT_EPOCH, "bad_body", 0, False, None),
        (5, None, MIDNIGHT_EPOCH, "collected", 2, True, "raised"),
        (6, 3, None, "quarantined", 0, True, None),
        (7, 4, 1000 * MIDNIGHT_EPOCH, "collected", 2, True, None),
        (8, 4, -1000 * MIDNIGHT_EPOCH, "collected", 2, False, "raised"),
        (9, 1, MIDNIGHT_EPOCH, "unpaired", 0, False, None),
    ]
    quarantined_rows = (
        spark.read.parquet(str(tmp_path / "quarantine")).orderBy("file_id").collect()
    )
    actual = [
        (row.file_id, row.reason, json.loads(row.content)["air"])
        for row in quarantined_rows
    ]
    assert actual == [(2, "no_air", NO_AIR), (6, "no_timestamp", POOR_AIR)]


@pytest.mark.parametrize(
    "body, fate", [(POOR_AIR, "collected"), (NO_AIR, "quarantined"), ("{", "bad_body")]
)
def test_handles_all_polls_having_same_outcome(spark, tmp_path, body, fate):
    polls = trace(
        spark, tmp_path, [make_response(1, weather_body())], [make_response(1, body)]
    )
    assert [poll[:4] for poll in polls] == [(1, 1, MIDNIGHT_EPOCH, fate)]


def test_empty_logs_produce_empty_trace(spark, tmp_path):
    assert trace(spark, tmp_path, [], []) == []


def test_reconciliation_fails_when_history_has_poll_that_never_landed(spark, tmp_path):
    append_history(
        frame(spark, OBSERVATIONS_SCHEMA, [make_observation(99)] * 2),
        str(tmp_path / "history"),
    )
    weather = [make_response(poll_id, weather_body()) for poll_id in (1, 2)]
    with pytest.raises(
        RuntimeError, match="2 collected and 1 quarantined polls do not add up to 2"
    ):
        trace(
            spark,
            tmp_path,
            weather,
            [make_response(1, POOR_AIR), make_response(2, NO_AIR)],
        )


def test_counts_landed_and_collected_polls_without_extra_scans(
    spark, tmp_path, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    recorded_counts = []
    original_count = dataframe_cls.count

    def record_count(df):
        recorded_counts.append(original_count(df))
        return recorded_counts[-1]

    monkeypatch.setattr(dataframe_cls, "count", record_count)
    # Polls with an unknown AQI class are collected, but add no rows for the alerting step to count.
    bodies = [NO_AIR] + [{"list": [make_air_element(aqi=0)]}] * 20
    weather = [make_response(poll_id, weather_body()) for poll_id in range(len(bodies))]
    polls = trace(
        spark, tmp_path, weather, [make_response(*poll) for poll in enumerate(bodies)]
    )
    assert [poll[3] for poll in polls] == ["quarantined"] + ["collected"] * 20
    assert sum(recorded_counts) < 20
