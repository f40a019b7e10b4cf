"""Tests that streaming output is independent of batch boundaries, arrival order, interruptions and restarts."""

import json
import os
import random

import pyarrow.parquet as pq
import pytest

from airshed.jobs import dashboard
from airshed.models.forest import SMALL_FOREST
from airshed.models.scoring import with_prediction
from airshed.models.store import load_deployed_model, load_model, get_latest_version
from airshed.plans import streams, streams_sql
from airshed.schema import LANDED_FILES_SCHEMA, OBSERVATIONS_SCHEMA, RESPONSES_SCHEMA
from airshed.sources import dataset
from airshed.sources.folders import create_file_stream_reader
from airshed.sources.landing import read_landing_folder, stream_landing_folder
from airshed.sources.tables import create_empty_df, read_parquet
from airshed.streaming import alerts, ingest, live_tables, scoring
from tests.comparing import assert_same_rows, run_sql, get_reference_sql
from tests.made_up import (
    DAY,
    HOUR,
    MIDNIGHT_EPOCH,
    envelope,
    make_landed_file,
    make_response,
    to_table,
)
from tests.stopping import stopped_after_write, wait_until

NUM_BATCHES = 3


class FileStreamSource:
    """A streaming source backed by a directory that tests write Parquet files to."""

    def __init__(self, spark, folder, schema=LANDED_FILES_SCHEMA):
        folder.mkdir()
        self.folder, self.schema = folder, schema
        self.stream = (
            create_file_stream_reader(spark).schema(schema).parquet(str(folder))
        )

    def deliver(self, *rows):
        pq.write_table(
            to_table(self.schema, rows),
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
        )


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "inbox")


@pytest.fixture
def models(spark, awkward_tables):
    return {
        name: load_deployed_model(dataset.forest_nodes(spark, awkward_tables), name)
        for name in ("main", "small")
    }


@pytest.fixture
def arriving(awkward_tables, tmp_path, monkeypatch):
    """Return a generator function that writes the tables in batches, yielding the data directory after each.

    Scratch paths are fixed so that each run of a named query resumes from the previous run.
    """
    monkeypatch.setattr(
        streams, "scratch_path", lambda _, purpose: str(tmp_path / purpose)
    )

    def write_batches(in_order):
        for batch_id in range(NUM_BATCHES):
            for name in (
                "landed_files",
                "weather_responses",
                "air_responses",
                "forest_nodes",
            ):
                table = pq.read_table(dataset.table_path(awkward_tables, name))
                if name == "landed_files" and in_order:
                    table = table.sort_by(
                        [("modified_at", "ascending"), ("file_id", "ascending")]
                    )
                else:
                    table = table.take(
                        random.Random(name).sample(
                            range(table.num_rows), table.num_rows
                        )
                    )
                batch_size = (
                    table.num_rows
                    if name == "forest_nodes"
                    else table.num_rows // NUM_BATCHES + 1
                )
                table_dir = tmp_path / "data" / f"{name}.parquet"
                table_dir.mkdir(parents=True, exist_ok=True)
                pq.write_table(
                    table.slice(batch_id * batch_size, batch_size),
                    table_dir / f"{batch_id}.parquet",
                )
            yield str(tmp_path / "data")

    return write_batches


@pytest.mark.parametrize(
    "query", [streams.stream_collect_observations, streams.stream_scored_history]
)
def test_append_streams_resume_from_checkpoint(spark, awkward_tables, arriving, query):
    for data_dir in arriving(in_order=False):
        query(spark, data_dir)
    assert_same_rows(
        query(spark, data_dir).toArrow(),
        run_sql(get_reference_sql(query), awkward_tables),
    )


@pytest.mark.parametrize(
    "query, writes",
    [
        (streams.stream_latest_reading, 1),
        (streams.stream_recent_readings, 1),
        (streams.stream_window_summary, 1),
        (streams.stream_polling_sessions, 1),
        (streams.stream_provider_updates, 1),
        (streams.stream_pair_responses, 2),
        (streams.stream_aqi_alerts, 1),
        (streams.stream_aqi_alerts, 2),
    ],
)
def test_stateful_streams_recover_from_mid_batch_failure(
    spark, awkward_tables, arriving, query, writes
):
    batches = arriving(in_order=query is streams.stream_aqi_alerts)
    query(spark, next(batches))
    with stopped_after_write(writes):
        query(spark, next(batches))
    assert_same_rows(
        query(spark, next(batches)).toArrow(),
        run_sql(get_reference_sql(query), awkward_tables),
    )


def test_pairs_are_landed_exactly_once_after_failure_between_writes(
    spark, awkward_tables, arriving, tmp_path
):
    batches = arriving(in_order=False)
    with stopped_after_write():
        streams.stream_pair_responses(spark, next(batches))
    for data_dir in batches:
        streams.stream_pair_responses(spark, data_dir)
    records = [
        json.loads(row.content)
        for row in read_landing_folder(spark, str(tmp_path / "landing")).collect()
    ]
    pairs = run_sql(streams_sql.STREAM_PAIR_RESPONSES, awkward_tables).to_pylist()
    assert sorted(
        repr((record["poll_id"], record["weather"], record["air"]))
        for record in records
    ) == sorted(
        repr(
            (
                pair["poll_id"],
                json.loads(pair["weather_body"]),
                json.loads(pair["air_body"]),
            )
        )
        for pair in pairs
    )


@pytest.mark.parametrize(
    "query, loads",
    [
        (
            streams.stream_aqi_alerts,
            ["alerts/spool/_checkpoint/commits/[0-9]", "alerts/alerts/load=*"],
        ),
        (streams.stream_newest_only_history, ["scored/[0-9]*"]),
    ],
)
def test_order_sensitive_queries_process_unordered_backlog_in_multiple_batches(
    spark, awkward_tables, arriving, tmp_path, monkeypatch, query, loads
):
    monkeypatch.setattr("airshed.sources.folders._BATCH_BYTES_PER_CORE", 1)
    monkeypatch.setattr("airshed.streaming.ordering.ROWS_PER_STEP", 60)
    *_, data_dir = arriving(in_order=False)
    assert_same_rows(
        query(spark, data_dir).toArrow(),
        run_sql(get_reference_sql(query), awkward_tables),
    )
    assert all(len(list(tmp_path.glob(pattern))) >= NUM_BATCHES for pattern in loads)


def test_late_file_merges_two_sessions(spark, inbox, tmp_path):
    def ingest_and_count_session_files(*hours):
        inbox.deliver(
            *(
                make_landed_file(hour, envelope(), landed=MIDNIGHT_EPOCH + hour * HOUR)
                for hour in hours
            )
        )
        live_tables.track_polling_sessions(
            inbox.stream, str(tmp_path / "out"), drain=True
        ).awaitTermination()
        return [
            row.files
            for row in live_tables.polling_sessions(spark, str(tmp_path / "out"))
            .read()
            .collect()
        ]

    assert ingest_and_count_session_files(0, 4) == [1, 1]
    assert ingest_and_count_session_files(2) == [3]


def test_late_data_is_kept_and_pairing_state_excludes_response_bodies(
    spark, inbox, tmp_path
):
    sources = [
        FileStreamSource(spark, tmp_path / name, RESPONSES_SCHEMA)
        for name in ("weather", "air")
    ]
    windows_path, updates_path, pairs_path, landing_path = (
        str(tmp_path / name) for name in ("windows", "updates", "pairs", "landing")
    )
    for epochs in (
        [MIDNIGHT_EPOCH, MIDNIGHT_EPOCH + 500 * DAY],
        [MIDNIGHT_EPOCH + DAY],
    ):
        inbox.deliver(
            *(make_landed_file(epoch, envelope(epoch, dt=epoch)) for epoch in epochs)
        )
        for source in sources:
            source.deliver(
                *(make_response(epoch, "{}", poll_epoch=epoch) for epoch in epochs)
            )
        queries = [
            live_tables.track_window_summaries(inbox.stream, windows_path, drain=True),
            ingest.track_provider_updates(inbox.stream, updates_path, drain=True),
            ingest.pair_responses(
                sources[0].stream,
                sources[1].stream,
                pairs_path,
                landing_path,
                drain=True,
            ),
        ]
        for query in queries:
            query.awaitTermination()
    assert all(
        "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
        for query in queries
    )
    assert live_tables.window_summaries(spark, windows_path).read().count() == 6
    assert (
        read_parquet(spark, updates_path, ingest.PROVIDER_UPDATES_SCHEMA).count() == 3
    )
    assert read_parquet(spark, pairs_path, ingest.PAIRS_SCHEMA).count() == 3
    assert (
        "string"
        not in spark.read.format("statestore")
        .load(f"{pairs_path}/_checkpoint")
        .schema.simpleString()
    )


def test_out_of_range_timestamp_does_not_fail_stream(spark, inbox, models, tmp_path):
    epochs = [
        MIDNIGHT_EPOCH,
        MIDNIGHT_EPOCH * 10**3,
        MIDNIGHT_EPOCH * 10**6,
        2**63 - 1,
        -(2**63),
    ]
    inbox.deliver(
        *(
            make_landed_file(file_id, envelope(epoch))
            for file_id, epoch in enumerate(epochs)
        )
    )
    history_path, scored_path, windows_path = (
        str(tmp_path / name) for name in ("history", "scored", "windows")
    )
    ingest.collect(inbox.stream, history_path, drain=True).awaitTermination()
    scoring.score_arrivals(
        inbox.stream, models["main"], "main", scored_path, drain=True
    ).awaitTermination()
    live_tables.track_window_summaries(
        inbox.stream, windows_path, drain=True
    ).awaitTermination()
    for path in (history_path, scored_path):
        assert sorted(
            spark.read.parquet(path).select("time_epoch").toArrow()[0].to_pylist()
        ) == sorted(epochs)
    assert live_tables.window_summaries(spark, windows_path).read().count() == 4


def test_model_swap_does_not_rescore_existing_rows(spark, inbox, models, tmp_path):
    path, snapshots = str(tmp_path / "scored"), []
    for file_id, name in enumerate(["small", "main"]):
        inbox.deliver(make_landed_file(file_id, envelope()))
        scoring.score_arrivals(
            inbox.stream, models[name], name, path, drain=True
        ).awaitTermination()
        snapshots.append(
            scoring.read_scored_history(spark, path).orderBy("file_id").collect()
        )
    assert [row.model_name for row in snapshots[1]] == ["small", "main"]
    assert snapshots[1][:1] == snapshots[0]

    views = {
        name: build_view(scoring.read_scored_history(spark, path))
        for name, build_view in dashboard.VIEWS.items()
    }
    predictions = [(row.file_id, row.pred_aqi) for row in snapshots[1]]
    assert predictions[0][1] != predictions[1][1]
    assert (
        sorted(
            views["aqi"]
            .filter("series = 'Predicted AQI'")
            .select("file_id", "value")
            .collect()
        )
        == predictions
    )
    assert (
        sorted(views["recent"].select("file_id", "pred_aqi").collect()) == predictions
    )
    plans = "".join(
        view._jdf.queryExecution().executedPlan().toString() for view in views.values()
    )
    assert "from_json" not in plans and "Python" not in plans


def test_score_latest_only_skips_backlog_and_late_files(spark, inbox, models, tmp_path):
    def score_and_get_file_ids(*files):
        inbox.deliver(*files)
        path = str(tmp_path / "scored")
        scoring.score_latest_only(
            inbox.stream, models["main"], "main", path, drain=True
        ).awaitTermination()
        return sorted(
            row.file_id for row in scoring.read_scored_history(spark, path).collect()
        )

    def make_file(minute, content=None):
        return make_landed_file(
            minute, content or envelope(), landed=MIDNIGHT_EPOCH + 60 * minute
        )

    assert score_and_get_file_ids(
        make_file(1), make_file(3), make_landed_file(100, envelope(), station_id=2)
    ) == [3, 100]
    assert score_and_get_file_ids(make_file(2)) == [3, 100]
    assert score_and_get_file_ids(make_file(4), make_file(5, content="{")) == [3, 100]
    assert score_and_get_file_ids(make_file(6)) == [3, 6, 100]


def test_landing_stream_handles_empty_folder_and_files_of_any_age(spark, tmp_path):
    def ingest_and_get_epochs():
        files_df = stream_landing_folder(spark, str(tmp_path / "landing"))
        ingest.collect(
            files_df, str(tmp_path / "history"), drain=True
        ).awaitTermination()
        return sorted(
            row.time_epoch
            for row in read_parquet(
                spark, str(tmp_path / "history"), OBSERVATIONS_SCHEMA
            ).collect()
        )

    assert ingest_and_get_epochs() == []
    (tmp_path / "landing" / "new.json").write_text(json.dumps(envelope(2)))
    (tmp_path / "landing" / "unfinished.json.tmp").write_text(json.dumps(envelope(3)))
    assert ingest_and_get_epochs() == [2]
    (tmp_path / "landing" / "old.json").write_text(json.dumps(envelope(1)))
    os.utime(tmp_path / "landing" / "old.json", (MIDNIGHT_EPOCH, MIDNIGHT_EPOCH))
    assert ingest_and_get_epochs() == ingest_and_get_epochs() == [1, 2]


def test_final_model_in_drain_mode_includes_last_batch(spark, inbox, tmp_path):
    for aqi in (1, 5):
        inbox.deliver(
            *(make_landed_file(100 * aqi + i, envelope(aqi=aqi)) for i in range(40))
        )
        empty_df = create_empty_df(spark, OBSERVATIONS_SCHEMA)
        for query in scoring.retrain_and_serve(
            inbox.stream, empty_df, str(tmp_path), True, settings=SMALL_FOREST
        ):
            query.awaitTermination()
    scored_df = scoring.read_scored_history(spark, str(tmp_path / "scored"))
    assert set(scored_df.select("aqi", "pred_aqi").collect()) == {(1, None), (5, 1.0)}
    assert (
        2.5
        < with_prediction(
            scored_df, load_model(spark, str(tmp_path / "model")), "again"
        )
        .first()
        .again
        < 3.5
    )


def test_running_job_raises_and_clears_alerts(spark, inbox, tmp_path):
    query = alerts.track_alerts(inbox.stream, str(tmp_path / "out"))
    try:
        for count, aqi in enumerate((5, 1), 1):
            inbox.deliver(
                make_landed_file(count, envelope(MIDNIGHT_EPOCH + count, aqi=aqi))
            )
            wait_until(
                lambda: alerts.read_alerts(spark, str(tmp_path / "out")).count()
                == count,
                [query],
            )
    finally:
        query.stop()
    wait_until(lambda: not spark.streams.active, [])


def test_running_scorer_loads_concurrently_trained_model(spark, inbox, tmp_path):
    def read_scored():
        return scoring.read_scored_history(spark, str(tmp_path / "scored"))

    inbox.deliver(
        *(make_landed_file(file_id, envelope(aqi=4)) for file_id in range(40))
    )
    empty_df = create_empty_df(spark, OBSERVATIONS_SCHEMA)
    queries = scoring.retrain_and_serve(
        inbox.stream, empty_df, str(tmp_path), False, 1, SMALL_FOREST
    )
    try:
        wait_until(lambda: get_latest_version(spark, str(tmp_path / "model")), queries)
        inbox.deliver(make_landed_file(40, envelope()))
        wait_until(lambda: read_scored().count() == 41, queries)
    finally:
        for query in queries:
            query.stop()
    assert read_scored().filter("file_id = 40").first().pred_aqi == 4.0
