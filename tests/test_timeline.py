import random

import pytest
from pyspark.sql import functions as F

from airshed.jobs.monitoring import backtest
from airshed.jobs.trends import rolling_means
from airshed.models.store import load_deployed_model
from airshed.operators.timeline import lookup_nearest_future, trailing_sums
from airshed.schema import (
    DOUBLE,
    FOREST_NODES_SCHEMA,
    LONG,
    OBSERVATIONS_SCHEMA,
    make_struct,
)
from tests.made_up import DAY, HOUR, frame, make_observation, make_tree_nodes

SCHEMA = make_struct(station_id=LONG, time_epoch=LONG, value=DOUBLE)


def create_per_second_df(spark, values):
    rows = (
        dict(station_id=station, time_epoch=time, value=value)
        for (station, time), value in values.items()
    )
    return frame(spark, SCHEMA, rows)


def count_shuffled_rows(plan):
    """Return the total number of shuffle records written by an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    records_written = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if plan.nodeName() == "Exchange"
        else 0
    )
    return records_written + sum(
        count_shuffled_rows(plan.children().apply(i))
        for i in range(plan.children().size())
    )


@pytest.fixture(scope="module")
def values():
    """Random values on a 20-second grid around the Unix epoch, to hit exact window boundaries and ties."""
    rng = random.Random(5)
    return {
        (rng.choice((1, 1, 1, 2)), 20 * rng.randrange(-400, 400)): rng.random()
        for _ in range(500)
    }


def test_trailing_sums_match_brute_force(spark, values):
    rows = trailing_sums(
        create_per_second_df(spark, values), 600, total="value"
    ).collect()
    assert len(rows) == len(values)
    for row in rows:
        window = [
            values.get((row.station_id, row.time_epoch - offset), 0)
            for offset in range(600)
        ]
        assert row.total == pytest.approx(sum(window))


def test_multi_window_sums_match_single_window_sums(spark, values):
    separate_df = df = create_per_second_df(
        spark, values | {(None, 0): 1.0, (1, None): 2.0, (2, 10): None}
    )
    for name, seconds in (("short", 100), ("long", 600), ("middle", 200)):
        separate_df = trailing_sums(separate_df, seconds, **{name: "value"})
    combined_df = trailing_sums(
        df, 600, short=("value", 100), long="value", middle=("value", 200)
    )
    assert sorted(combined_df.collect(), key=repr) == sorted(
        separate_df.collect(), key=repr
    )


@pytest.mark.parametrize("length", [250, 200, 1200])
def test_window_lengths_must_divide_each_other(spark, length):
    with pytest.raises(ValueError, match="must divide"):
        trailing_sums(
            create_per_second_df(spark, {}),
            600,
            half=("value", 300),
            other=("value", length),
        )


def test_trailing_sums_keep_rows_with_null_station_or_time(spark):
    df = trailing_sums(
        create_per_second_df(spark, {(None, 0): 1.0, (None, 1): 2.0, (1, None): 4.0}),
        600,
        total="value",
    )
    assert sorted(row.total for row in df.collect()) == [1.0, 3.0, 4.0]


def test_trailing_sums_use_configured_partition_count(spark, values):
    session = spark.newSession()
    for setting, partitions in (
        ("shuffle.partitions", 5),
        ("adaptive.coalescePartitions.initialPartitionNum", 11),
    ):
        session.conf.set(f"spark.sql.{setting}", partitions)
        assert (
            trailing_sums(
                create_per_second_df(session, values), 600, total="value"
            ).rdd.getNumPartitions()
            == partitions
        )


def test_rolling_means_handle_edge_cases(spark):
    rows = [
        *[make_observation(1, 1, -1, pm2_5=1.0, o3=1.0)] * 2,
        make_observation(2, 1, -1, pm2_5=3.0, o3=None),
        make_observation(3, 1, 8 * HOUR - 2, pm2_5=5.0, o3=5.0),
        make_observation(4, 1, 8 * HOUR - 1, pm2_5=7.0, o3=7.0),
        make_observation(5, 1, DAY - 1, pm2_5=9.0, o3=None),
        make_observation(6, 1, 0, pm2_5=-9999.0),
        make_observation(6, 1, 0, air_pos=1),
        make_observation(7, None, 0),
        make_observation(8, 1, None),
        make_observation(None, 2, 0, pm2_5=2.0, o3=4.0),
    ]
    means_df = rolling_means(frame(spark, OBSERVATIONS_SCHEMA, rows)).orderBy("file_id")
    assert means_df.select(
        "file_id", "points_24h", "points_8h", "pm2_5_24h", "o3_8h"
    ).collect() == [
        (None, 1, 1, 2.0, 4.0),
        (1, 2, 2, 2.0, 0.5),
        (2, 2, 2, 2.0, 0.5),
        (3, 3, 3, 3.0, 2.0),
        (4, 4, 2, 4.0, 6.0),
        (5, 3, 1, 7.0, None),
    ]
    assert rolling_means(frame(spark, OBSERVATIONS_SCHEMA, [])).isEmpty()


def test_large_value_outside_window_causes_no_precision_loss(spark):
    df = trailing_sums(
        create_per_second_df(spark, {(1, 10): 1e300, (1, 500): 0.25, (1, 610): 0.5}),
        600,
        total="value",
    )
    assert df.filter("time_epoch = 610").first().total == 0.75


def test_lookup_nearest_future_matches_brute_force(spark, values):
    rows = lookup_nearest_future(
        create_per_second_df(spark, values), F.col("time_epoch"), 600, 60
    ).collect()
    assert len(rows) == len(values)
    for row in rows:
        target = row.time_epoch + 600
        candidates = [
            time
            for time in range(target - 60, target + 61)
            if (row.station_id, time) in values
        ]
        assert row.nearest == min(
            candidates, key=lambda time: abs(time - target), default=None
        )


@pytest.mark.parametrize(
    "seconds, tolerance", [(600, 60), (0, 0), (30, 60), (2 * HOUR + 1, 2000)]
)
def test_lookup_nearest_future_matches_across_blocks_within_tolerance(
    spark, seconds, tolerance
):
    offsets = (-tolerance - 1, -tolerance, 0, tolerance, tolerance + 1)
    station_times = [
        (time, time + seconds + offset)
        for time in (-seconds, -1, 0, HOUR - 1)
        for offset in offsets
    ]
    df = create_per_second_df(
        spark,
        {
            (station, time): 0.0
            for station, times in enumerate(station_times)
            for time in times
        },
    )
    rows = lookup_nearest_future(df, F.col("time_epoch"), seconds, tolerance).collect()
    assert len(rows) == df.count()
    for row in rows:
        target = row.time_epoch + seconds
        candidates = [
            time
            for time in sorted(station_times[row.station_id])
            if abs(time - target) <= tolerance
        ]
        assert row.nearest == min(
            candidates, key=lambda time: abs(time - target), default=None
        )


def test_lookup_nearest_future_keeps_rows_with_nulls(spark):
    values = {
        (None, 0): 1.0,
        (None, 600): 2.0,
        (1, None): 3.0,
        (1, 0): 4.0,
        (1, 600): None,
        (1, 601): 5.0,
    }
    rows = lookup_nearest_future(
        create_per_second_df(spark, values), F.col("value"), 600, 60
    ).collect()
    assert len(rows) == len(values)
    assert [row for row in rows if row.nearest is not None] == [(None, 0, 2.0)]


def test_lookup_nearest_future_shuffles_most_rows_only_once(spark):
    values = {(1, time): 0.0 for time in range(0, 4 * HOUR, 15)}
    df = lookup_nearest_future(
        create_per_second_df(spark, values), F.col("value"), 600, 60
    )
    df.collect()
    assert (
        len(values)
        <= count_shuffled_rows(df._jdf.queryExecution().executedPlan())
        < 1.25 * len(values)
    )


def test_lookup_nearest_future_uses_configured_partition_count(spark, values):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 5)
    assert (
        lookup_nearest_future(
            create_per_second_df(session, values), F.col("value"), 600, 60
        ).rdd.getNumPartitions()
        == 5
    )


def test_backtest_handles_edge_cases(spark):
    nodes_df = frame(
        spark,
        FOREST_NODES_SCHEMA,
        make_tree_nodes("main", 0, (3.0, "pm2_5", 20.0, 1.5, 4.5)),
    )
    forest = load_deployed_model(nodes_df, "main")
    rows = [
        *[make_observation(1, 1, -1, pm2_5=30.0)] * 2,
        make_observation(1, 1, -1, air_pos=1),
        make_observation(2, 1, 599, pm10=-9999.0),
        make_observation(2, 1, 599, air_pos=1),
        make_observation(3, 1, 659, aqi=5, temp=None),
        make_observation(4, 1, 659),
        make_observation(5, None, 0),
        make_observation(6, None, 600),
        make_observation(7, 1, None),
        make_observation(None, 1, 1199, aqi=1),
    ]
    assert backtest(frame(spark, OBSERVATIONS_SCHEMA, rows), forest).orderBy(
        "file_id"
    ).collect() == [
        (None, 1, 1199, 1.5, None, None, None, None),
        (1, 1, -1, 4.5, 3, 5, -0.5, -3),
        (3, 1, 659, None, None, None, None, None),
        (4, 1, 659, 1.5, None, None, None, None),
        (5, None, 0, 1.5, None, None, None, None),
        (6, None, 600, 1.5, None, None, None, None),
        (7, 1, None, 1.5, None, None, None, None),
    ]
    assert backtest(frame(spark, OBSERVATIONS_SCHEMA, []), forest).isEmpty()
