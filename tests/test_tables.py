from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from airshed.schema import LONG, make_struct
from airshed.sources.folders import HadoopPath
from airshed.sources.tables import UpsertTable, append_once, read_parquet
from airshed.sources.workspace import materialize, get_shared_folder
from tests.made_up import frame

AMOUNTS_SCHEMA = make_struct(key=LONG, amount=LONG)


def create_amounts_df(spark, *pairs):
    return frame(
        spark, AMOUNTS_SCHEMA, (dict(key=key, amount=amount) for key, amount in pairs)
    )


def get_totals_table(spark, path):
    return UpsertTable(
        spark,
        str(path),
        AMOUNTS_SCHEMA,
        lambda df: df.groupBy("key").agg(F.sum("amount").alias("amount")),
    )


def test_tables_are_empty_before_first_write(spark, tmp_path):
    for df in (
        read_parquet(spark, str(tmp_path / "none"), AMOUNTS_SCHEMA),
        get_totals_table(spark, tmp_path / "none").read(),
    ):
        assert df.schema == AMOUNTS_SCHEMA
        assert df.isEmpty()


def test_append_once_is_idempotent_per_load_name(spark, tmp_path):
    appended = [
        append_once(create_amounts_df(spark, (1, 1)), str(tmp_path), name)
        for name in ("a", "b", "a")
    ]
    assert appended == [True, True, False]
    assert read_parquet(spark, str(tmp_path), AMOUNTS_SCHEMA).count() == 2


def test_interrupted_write_is_not_visible_and_can_be_retried(spark, tmp_path):
    def write_then_fail(path):
        create_amounts_df(spark, (1, 100)).write.parquet(path)
        raise InterruptedError

    append_once(create_amounts_df(spark, (1, 1)), str(tmp_path), "a")
    with pytest.raises(InterruptedError):
        HadoopPath(spark, str(tmp_path)).publish("load=b", write_then_fail)
    assert spark.read.parquet(str(tmp_path)).count() == 1
    assert append_once(create_amounts_df(spark, (1, 2)), str(tmp_path), "b")
    assert sorted(
        row.amount for row in spark.read.parquet(str(tmp_path)).collect()
    ) == [1, 2]


def test_upserts_are_idempotent_and_compaction_limits_folders_read(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(UpsertTable, "FAN_IN", 3)
    folders_read = []
    for day in range(1, 11):
        table = get_totals_table(spark, tmp_path)
        assert table.upsert(
            create_amounts_df(spark, (0, day), (0, day), (day, 1)), f"day-{day}"
        )
        assert not table.upsert(create_amounts_df(spark, (0, 1000)), "day-1")
        assert not table.upsert(create_amounts_df(spark, (0, 1000)), f"day-{day}")
        df = table.read()
        assert dict(df.collect()) == {0: day * (day + 1)} | dict.fromkeys(
            range(1, day + 1), 1
        )
        folders_read.append(len({Path(file).parent for file in df.inputFiles()}))
    assert folders_read == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert [int(Path(path).name) for path in table.superseded_paths()] == list(
        range(1, 9)
    )


def test_counts_numbered_entries_without_listing_directory(spark, tmp_path):
    for count in range(20):
        assert HadoopPath(spark, str(tmp_path)).count_numbered(str) == count
        (tmp_path / str(count + 1)).mkdir()


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(create_amounts_df(spark, (1, 2)))
    assert materialized_df.inputFiles()
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_local_session_creates_and_reuses_temp_checkpoint_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(sparkContext=context, conf={})
    assert (
        get_shared_folder(session)
        == get_shared_folder(session)
        == str(next(tmp_path.iterdir()))
    )
