import json

import pytest
from pyspark.ml import PipelineModel

from airshed import cli
from airshed.plans import steps_sql
from airshed.plans.catalog import named_queries
from airshed.sources.dataset import table_path
from tests.comparing import assert_same_rows, run_sql
from tests.made_up import make_air_element, envelope
from tests.stopping import wait_until


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)

    def run_command(*args, **options):
        cli.main([*args, *(f"--{name}={value}" for name, value in options.items())])

    return run_command


def test_list_describes_every_query(run, capsys):
    run("list")
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(named_queries())
    assert all(line.endswith(".") for line in lines)


def test_query_prints_or_writes_results(spark, run, small_tables, tmp_path, capsys):
    run("query", "latest_air_quality", data=small_tables)
    assert "aqi_label" in capsys.readouterr().out
    run("query", "latest_air_quality", data=small_tables, output=tmp_path / "latest")
    assert spark.read.parquet(str(tmp_path / "latest")).count() > 0


def test_end_to_end_pipeline_from_logs_to_cards(
    spark, run, small_tables, tmp_path, capsys
):
    landing, history, model = (
        tmp_path / name for name in ("landing", "history", "model")
    )
    logs = {
        source: table_path(small_tables, f"{source}_responses")
        for source in ("weather", "air")
    }
    with pytest.raises(SystemExit, match="no rows"):
        run("train", history=history, model=model)
    run("land", landing=landing, **logs)
    for _ in range(2):
        run("collect", landing=landing, history=history)
    run("train", history=history, model=model)
    assert (
        PipelineModel.load(capsys.readouterr().out.strip()).stages[-1].getNumTrees
        == 100
    )
    run("serve", "--drain", landing=landing, model=model, into=tmp_path / "scored")
    run("snapshot", landing=landing, model=model, output=tmp_path / "cards")

    collected, scored, cards = (
        spark.read.parquet(str(tmp_path / name))
        for name in ("history", "scored", "cards")
    )
    assert_same_rows(
        collected.toArrow(), run_sql(steps_sql.STREAM_INGEST, small_tables)
    )
    assert scored.dropna().count() == collected.select("file_id").distinct().count()
    assert_same_rows(
        cli.show(spark, "cards", str(tmp_path / "scored")).toArrow(), cards.toArrow()
    )
    assert cards.dropna().count() == collected.select("station_id").distinct().count()


def test_folder_commands_process_poller_files(
    spark, run, small_tables, tmp_path, capsys
):
    landing = tmp_path / "landing"
    landing.mkdir()
    # One synthetic envelope and one deliberately truncated file.
    (landing / "good.json").write_text(json.dumps(envelope(aqi=5)))
    (landing / "cut.json").write_text("{")
    nodes_path = table_path(small_tables, "forest_nodes")
    run("watch", "--drain", landing=landing, history=tmp_path / "history", station=9)
    run("compact", history=tmp_path / "history", into=tmp_path / "compact")
    run(
        "serve",
        "--drain",
        landing=landing,
        model=nodes_path,
        deployed="small",
        into=tmp_path / "scored",
    )
    run("alert", "--drain", landing=landing, into=tmp_path / "alerts")
    run("scan", landing=landing)
    run("quarantine", landing=landing, into=tmp_path / "aside")

    def read_single_row(name):
        (row,) = spark.read.parquet(str(tmp_path / name)).collect()
        return row

    assert read_single_row("compact").station_id == 9
    assert (
        read_single_row("scored").model_name == "small"
        and read_single_row("scored").pred_aqi > 0
    )
    assert read_single_row("alerts/alerts").event == "raised"
    assert read_single_row("aside").reason == "malformed"
    assert "good.json" in capsys.readouterr().out


def test_legacy_monitor_waits_for_data_fits_once_and_detects_overwrites(
    spark, run, tmp_path, monkeypatch
):
    landing = tmp_path / "landing"
    output_dir = tmp_path / "monitor"

    def write_poll_file(name, aqi):
        (landing / "_unfinished").write_text(
            json.dumps(
                envelope(timestamp=None, elements=[make_air_element(aqi=aqi)] * 30)
            )
        )
        (landing / "_unfinished").rename(landing / name)

    run("monitor", "--drain", landing=landing, into=output_dir)
    write_poll_file("poll_000000.json", None)
    write_poll_file("poll_000001.json.bak", 4)
    monkeypatch.setattr("airshed.streaming.legacy.LEGACY_REFRESH_SECONDS", 1)
    query = cli.monitor_folder(spark, str(landing), str(output_dir))
    try:
        wait_until(lambda: query.lastProgress, [query])
        write_poll_file("poll_000000.json", 2)
        wait_until(lambda: list(output_dir.glob("history/load=*")), [query])
    finally:
        query.stop()
    wait_until(lambda: not spark.streams.active, [])
    write_poll_file("poll_000000.json", 5)
    run("monitor", "--drain", landing=landing, into=output_dir)
    history = spark.read.parquet(str(output_dir / "history")).select(
        "aqi", "trained_on", "prediction_int"
    )
    assert sorted(history.collect()) == [(2, True, 2), (4, False, 2), (5, False, 2)]
    run(
        "show", "legacy-cards", scored=output_dir / "history", output=tmp_path / "cards"
    )
    assert (
        spark.read.parquet(str(tmp_path / "cards")).first().predicted_aqi == "2 (Fair)"
    )
