import collections
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from airshed.jobs.regional import compare_with_neighbours, find_pollution_zones
from airshed.operators.components import connected_components
from airshed.operators.proximity import EARTH_RADIUS_KM, find_nearby
from airshed.operators.slices import SLICE, RangeSlices
from airshed.schema import LONG, OBSERVATIONS_SCHEMA, STATIONS_SCHEMA, make_struct
from tests.made_up import frame, make_observation


def nearby(spark, coords):
    rows = (
        dict(station_id=station_id, lat=lat, lon=lon)
        for station_id, (lat, lon) in enumerate(coords)
    )
    return find_nearby(frame(spark, STATIONS_SCHEMA, rows), 25)


def compute_distances_km(coords):
    lat, lon = np.radians(coords).T
    haversine = np.sin((lat[:, None] - lat) / 2) ** 2
    haversine += (
        np.cos(lat[:, None]) * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(haversine.clip(0, 1)))


def test_links_cover_each_nearby_pair_exactly_once_without_enumerating_pairs(spark):
    rng = random.Random(2)
    on_date_line = [
        (rng.gauss(40, 0.08), rng.gauss(0, 0.1) % 360 - 180) for _ in range(1200)
    ]
    around_pole = [(rng.uniform(89.7, 90), rng.uniform(-180, 180)) for _ in range(60)]
    scattered = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(40)]
    coords = (
        on_date_line + around_pole + scattered + [(40.1, 180.0)] * 50 + [(40.1, -180.0)]
    )
    members_df, links_df = nearby(spark, coords)

    other_members_df = members_df.toDF("other_id", "other_group")
    pairs = (
        members_df.join(links_df, "group")
        .join(other_members_df, "other_group")
        .select("station_id", "other_id")
        .toArrow()
    )
    pair_counts = np.zeros((len(coords), len(coords)), dtype=int)
    np.add.at(
        pair_counts, (pairs["station_id"].to_numpy(), pairs["other_id"].to_numpy()), 1
    )
    assert (pair_counts == (compute_distances_km(coords) <= 25)).all()
    assert links_df.count() < pairs.num_rows / 4


def test_colocated_stations_produce_one_link(spark):
    assert nearby(spark, [(-6.0, 107.0)] * 3000).links.count() == 1


def test_outlier_does_not_reduce_precision_of_its_own_neighbour_mean(spark):
    pm2_5_values = [1e30, 12.5, 1e9]
    history_df = frame(
        spark,
        OBSERVATIONS_SCHEMA,
        (
            make_observation(n, station_id=n, pm2_5=value)
            for n, value in enumerate(pm2_5_values)
        ),
    )
    stations_df = frame(
        spark, STATIONS_SCHEMA, (dict(station_id=n, lat=0.0, lon=0.0) for n in range(3))
    )
    rows = (
        compare_with_neighbours(history_df, stations_df).orderBy("station_id").collect()
    )
    assert [row.neighbour_pm2_5 for row in rows] == [(12.5 + 1e9) / 2, 5e29, 5e29]


def test_skewed_station_locations_are_joined_in_balanced_partitions(spark, monkeypatch):
    max_slice_fractions = []
    original_join = RangeSlices.join

    def record_skew_and_join(slices, df, lookup_df, how="inner"):
        slice_counts_df = slices._assign(df).groupBy(*slices._keys, SLICE).count()
        max_slice_fractions.append(
            slice_counts_df.agg(F.max("count") / 1500).first()[0]
        )
        return original_join(slices, df, lookup_df, how)

    monkeypatch.setattr(RangeSlices, "join", record_skew_and_join)
    monkeypatch.setattr("airshed.operators.joins.MAX_BROADCAST_ROWS", 0)
    coords = [(0.5, 0.5)] * 500 + [(i % 50, i // 50) for i in range(1000)]
    stations_df = frame(
        spark,
        STATIONS_SCHEMA,
        (dict(station_id=n, lat=lat, lon=lon) for n, (lat, lon) in enumerate(coords)),
    )
    history_df = frame(
        spark,
        OBSERVATIONS_SCHEMA,
        (make_observation(n, station_id=n, aqi=5) for n in range(1500)),
    )
    assert (
        compare_with_neighbours(history_df, stations_df)
        .filter("neighbours = 499")
        .count()
        == 500
    )
    assert (
        find_pollution_zones(history_df, stations_df).filter("zone_size = 500").count()
        == 500
    )
    assert len(max_slice_fractions) >= 6 and max(max_slice_fractions) < 0.1


def find_reference_components(edges):
    neighbours = collections.defaultdict(set)
    for src, dst in edges:
        if src != dst:
            neighbours[src].add(dst)
            neighbours[dst].add(src)
    components = []
    while neighbours:
        component = [next(iter(neighbours))]
        for src in component:
            component.extend(neighbours.pop(src) - set(component))
        components.append(sorted(component))
    return sorted(components)


@pytest.mark.parametrize("size", [0, 300])
def test_connected_components_match_bfs_in_each_scope(spark, size):
    rng = random.Random(4)
    graphs = [
        [(node, node + 1) for node in range(size)],
        [(size, node) for node in range(size)] * 2,
        [(rng.randrange(size), rng.randrange(size)) for _ in range(size // 2)],
        [(7, 7)],
    ]
    rows = (
        dict(day=day, node=src, other=dst)
        for day, edges in enumerate(graphs)
        for src, dst in edges
    )
    labels_df = connected_components(
        frame(spark, make_struct(day=LONG, node=LONG, other=LONG), rows), ["day"]
    )
    components = (
        labels_df.groupBy("day", "component")
        .agg(F.sort_array(F.collect_list("node")).alias("nodes"))
        .collect()
    )
    for day, edges in enumerate(graphs):
        assert sorted(
            row.nodes for row in components if row.day == day
        ) == find_reference_components(edges)
