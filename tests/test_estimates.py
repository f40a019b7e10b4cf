"""Validate sketch estimates and clustering results against exact calculations."""

import numpy as np
import pytest

from airshed.jobs import regional
from airshed.plans import reports
from airshed.plans.shared_sql import FEATURES, HISTORY_CTES, OBS_DATE, each
from airshed.schema import OBSERVATIONS_SCHEMA, POLLUTANTS
from tests.comparing import run_sql
from tests.made_up import frame, make_observation


@pytest.fixture(params=["medium_tables", "awkward_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_quantiles_are_within_their_rank_error(spark, data_dir):
    points = run_sql(
        f"WITH {HISTORY_CTES} FROM plausible LEFT JOIN stations USING (station_id)",
        data_dir,
    ).to_pylist()
    rows = reports.approx_pollutant_quantiles(spark, data_dir).collect()
    assert len(rows) == len({point["country"] for point in points}) * len(POLLUTANTS)
    for row in rows:
        values = np.array(
            [
                point[row.pollutant]
                for point in points
                if point["country"] == row.country
            ]
        )
        assert (row.points, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert row.min_value <= row.p50 <= row.p90 <= row.p99 <= row.max_value
        for estimate, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            assert (values < estimate).sum() <= (quantile + 0.002) * len(values) + 1
            assert (values <= estimate).sum() >= (quantile - 0.002) * len(values) - 1


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    sql = f"""
        WITH dated AS (SELECT {OBS_DATE} AS obs_date, station_id, (station_id, {FEATURES}) AS reading FROM observations)
        SELECT DISTINCT obs_date, count(*) OVER same_day AS row_count,
               count(DISTINCT reading) OVER same_day AS readings,
               count(DISTINCT station_id) OVER same_day AS station_count,
               count(DISTINCT reading) OVER so_far AS readings_to_date,
               count(DISTINCT station_id) OVER so_far AS stations_to_date
        FROM dated WINDOW same_day AS (PARTITION BY obs_date), so_far AS (ORDER BY obs_date) ORDER BY obs_date"""
    estimates = (
        reports.approx_distinct_readings(spark, data_dir).orderBy("obs_date").collect()
    )
    for estimate, exact in zip(
        estimates, run_sql(sql, data_dir).to_pylist(), strict=True
    ):
        assert (estimate.obs_date, estimate.row_count) == (
            exact.pop("obs_date"),
            exact.pop("row_count"),
        )
        assert {name: estimate[name] for name in exact} == pytest.approx(
            exact, rel=0.05, abs=2
        )


def test_clusters_are_compact_and_stations_are_assigned_to_nearest_centroid(
    spark, data_dir
):
    sql = f"""
        WITH {HISTORY_CTES}
        SELECT station_id, count(*), {each(FEATURES, "avg({0})")} FROM plausible GROUP BY 1 ORDER BY 1"""
    exact = run_sql(sql, data_dir).to_pandas().to_numpy()
    rows = (
        reports.cluster_stations(spark, data_dir)
        .orderBy("station_id")
        .toArrow()
        .to_pandas()
    )
    profiles = np.stack(rows.profile)
    means = exact[:, 2:]
    assert (rows[["station_id", "points"]].to_numpy() == exact[:, :2]).all()
    assert profiles == pytest.approx(
        (means - means.mean(axis=0)) / means.std(axis=0), abs=1e-8
    )

    cluster_ids = np.unique(rows.cluster_id)
    assert (
        list(cluster_ids) == list(rows.groupby("cluster_id").station_id.min())
        and len(cluster_ids) == 5
    )
    centroids = np.stack(
        [
            profiles[rows.cluster_id == cluster_id].mean(axis=0)
            for cluster_id in cluster_ids
        ]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[
        np.arange(len(rows)), cluster_ids.searchsorted(rows.cluster_id)
    ]
    assert rows.distance.to_numpy() == pytest.approx(assigned_distances)
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).mean() >= 0.97
    assert (assigned_distances**2).sum() <= 0.7 * (profiles**2).sum()


@pytest.mark.parametrize(
    "temperatures, clusters",
    [
        ([0.1], [0]),
        ([0.1, 0.1, 0.1], [0, 0, 0]),
        ([5, 9, 5, 7], [0, 1, 0, 3]),
        ([0] * 50 + [1e-7, 2e-7, 3e-7, 50], [0] * 50 + [50, 51, 52, 53]),
    ],
)
def test_few_distinct_profiles_each_get_a_cluster(spark, temperatures, clusters):
    # Point counts vary by station, so means of identical values differ by floating-point rounding error.
    rows = (
        make_observation(10 * station_id + i, station_id, temp=temp, no2=0.1)
        for station_id, temp in enumerate(temperatures)
        for i in range(1 + station_id % 3)
    )
    result = (
        regional.cluster_stations(frame(spark, OBSERVATIONS_SCHEMA, rows))
        .orderBy("station_id")
        .collect()
    )
    assert [row.cluster_id for row in result] == clusters
