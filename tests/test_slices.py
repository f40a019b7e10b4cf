"""Tests that range-sliced windows match native window functions and split hot keys into small slices."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from airshed.operators import joins, slices
from airshed.operators.slices import RangeSlices
from tests.comparing import assert_same_rows

NUM_ROWS = 6000


def make_key_window():
    return Window.partitionBy("key")


def make_ordered_window():
    return make_key_window().orderBy("time", "id")


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed data: key 0 has half of the rows, mostly at one timestamp, and key 1 has a sixth."""
    return spark.range(NUM_ROWS).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 3 = 0 THEN 1 ELSE id % 401 END AS key",
        "if(id % 6 < 4, 500, pmod(hash(id), 1000)) AS time",
        "pmod(hash(id, 1), 3) AS state",
        "hash(id, 2) AS amount",
    )


@pytest.fixture(scope="module", params=["true", "key = 0 AND time < 300", "false"])
def sliced(request, rows):
    """Return slices fitted to the full data, an unrepresentative subset or an empty DataFrame."""
    return RangeSlices(rows.filter(request.param), ["key"], ["time", "id"])


def test_running_total(rows, sliced):
    amount_sum = F.sum("amount")
    expected = rows.withColumns(
        {
            "so_far": amount_sum.over(make_ordered_window()),
            "total": amount_sum.over(make_key_window()),
        }
    )
    assert_same_rows(
        sliced.running_total(rows, F.col("amount"), "so_far").toArrow(),
        expected.toArrow(),
    )


def test_max_over_preceding_rows(rows, sliced):
    expected = rows.withColumn(
        "best",
        F.max("amount").over(
            make_ordered_window().rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    assert_same_rows(
        sliced.greatest_before(rows, F.col("amount"), "best").toArrow(),
        expected.toArrow(),
    )


def test_min_and_max_per_key(rows, sliced):
    expected = rows.withColumns(
        {
            "low": F.min("amount").over(make_key_window()),
            "high": F.max("amount").over(make_key_window()),
        }
    )
    assert_same_rows(
        sliced.extremes(rows, F.col("amount"), "low", "high").toArrow(),
        expected.toArrow(),
    )


@pytest.mark.parametrize(
    "changed",
    [lambda prev, curr: ~curr.eqNullSafe(prev), lambda prev, curr: curr < prev],
)
def test_count_changes(rows, sliced, changed):
    is_change = F.coalesce(
        changed(F.lag("state").over(make_ordered_window()), F.col("state")),
        F.lit(False),
    )
    expected = rows.withColumn("is_change", is_change).withColumn(
        "changes", F.count_if("is_change").over(make_ordered_window())
    )
    assert_same_rows(
        sliced.count_changes(rows, F.col("state"), changed, "changes").toArrow(),
        expected.toArrow(),
    )


def test_hot_key_is_split_even_within_one_timestamp(rows):
    assigned_df = RangeSlices(rows, ["key"], ["time", "id"])._assign(rows)
    assert (
        assigned_df.groupBy("key", slices.SLICE).count().agg(F.max("count")).first()[0]
        < NUM_ROWS / 20
    )


def test_result_is_unchanged_with_thousands_of_slice_boundaries(rows, monkeypatch):
    monkeypatch.setattr(slices, "_CUTS_PER_PARTITION", slices.MAX_CUTS)
    numbered_df = (
        RangeSlices(rows, ["key"], ["time", "id"])
        .running_total(rows, F.lit(1), "nth")
        .drop("total")
    )
    assert_same_rows(
        numbered_df.toArrow(),
        rows.withColumn("nth", F.count("*").over(make_ordered_window())).toArrow(),
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("limit, is_hinted", [(1000, True), (10, False)])
def test_lookup_is_broadcast_only_when_small(
    spark, rows, monkeypatch, how, limit, is_hinted
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    lookup_df = spark.range(0, 500, 2).selectExpr("id AS key", "id * 7 AS found")
    joined_df = joins.join_lookup(rows, lookup_df, ["key"], ["id"], how)
    assert (
        "broadcast" in joined_df._jdf.queryExecution().analyzed().toString()
    ) == is_hinted
    assert_same_rows(joined_df.toArrow(), rows.join(lookup_df, "key", how).toArrow())


def test_slice_boundaries_do_not_appear_in_query_plan(spark):
    df = spark.range(NUM_ROWS).selectExpr(
        "id % 2 AS key", "concat('place-', id) AS place"
    )
    totals_df = RangeSlices(df, ["key"], ["place"]).running_total(df, F.lit(1), "rank")
    assert sorted(row.rank for row in totals_df.collect()) == sorted(
        [*range(1, NUM_ROWS // 2 + 1)] * 2
    )
    assert not re.search(r"place-\d", totals_df._jdf.queryExecution().toString())
