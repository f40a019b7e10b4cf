"""Find nearby stations without enumerating every pair in a dense area.

Stations are indexed in a 3D grid, which has no discontinuity at the date line or the poles. Cell pairs entirely
within the radius are linked at cell level, and pairs entirely outside it are pruned. The remaining pairs are
subdivided until they contain few enough stations to compare pairwise.
"""

import itertools
import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.operators.joins import join_lookup
from airshed.sources.workspace import materialize

EARTH_RADIUS_KM = 6371.0

# A cell pair with more station pairs than this is subdivided instead of compared pairwise.
MAX_PAIRS_PER_CELL_PAIR = 1024

# Coordinates are integers, scaled so that the radius is 2**36 units (under a micrometre per unit at 25 km). The
# smallest cell is a single position, so subdivision always terminates.
_REACH_BITS = 36
_BITS_PER_SPLIT = 2
_AXES = ("x", "y", "z")

# Every station also forms a singleton group.
_OWN_GROUP = "string(station_id) AS group"


class Proximity(NamedTuple):
    """Groups of stations (`station_id`, `group`) and links between them (`group`, `other_group`).

    Station A is near station B if and only if a link connects a group of A to a group of B. At most one such link
    exists. Links are stored in both directions, and a station is near itself.
    """

    members: DataFrame
    links: DataFrame


def find_nearby(stations: DataFrame, radius_km: float) -> Proximity:
    """Link stations whose great-circle distance is at most `radius_km`."""
    positions = _scaled_positions(stations, radius_km)
    cell_ids = []
    pairs_by_level = []
    dense_pairs = None
    for bits in range(_REACH_BITS, -1, -_BITS_PER_SPLIT):
        cell_ids.append(_cell_id(bits))
        pairs_by_level.append(
            materialize(
                _classify_cell_pairs(_candidate_pairs(positions, bits, dense_pairs))
            )
        )
        dense_pairs = pairs_by_level[-1].filter("verdict = 'crowded'")
        if dense_pairs.isEmpty():
            break

    pairs = reduce(DataFrame.union, pairs_by_level)
    cell_links = pairs.filter("verdict = 'near'").selectExpr(
        "cell AS group", "other_cell AS other_group"
    )
    station_cells = positions.withColumn("cell", F.explode(F.array(*cell_ids)))
    cell_members = station_cells.selectExpr("station_id", "cell AS group")
    linked_members = join_lookup(
        cell_members, cell_links.select("group").distinct(), ["group"], ["station_id"]
    )
    return Proximity(
        members=positions.selectExpr("station_id", _OWN_GROUP).unionByName(
            linked_members
        ),
        links=cell_links.unionByName(
            _find_station_links(pairs.filter("verdict = 'few'"), station_cells)
        ),
    )


def _scaled_positions(stations: DataFrame, radius_km: float) -> DataFrame:
    chord = 2 * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2)
    lat, lon = F.radians("lat"), F.radians("lon")
    unit_vector = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    scaled = (F.floor(value * (2**_REACH_BITS / chord)) for value in unit_vector)
    return stations.select(
        "station_id", *(value.alias(axis) for axis, value in zip(_AXES, scaled))
    )


def _cell_id(bits: int) -> Column:
    """Return the ID of the grid cell with side length `2**bits` that contains a position."""
    return F.concat_ws(":", F.lit(bits), *(F.shiftright(axis, bits) for axis in _AXES))


def _with_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"other_{name}" for name in df.columns))


def _candidate_pairs(
    positions: DataFrame, bits: int, dense_pairs: DataFrame | None
) -> DataFrame:
    """Return cell pairs with bounding boxes: adjacent cells at the top level, otherwise children of `dense_pairs`."""
    cells = positions.groupBy(
        _cell_id(bits).alias("cell"), _cell_id(bits + _BITS_PER_SPLIT).alias("parent")
    ).agg(
        F.count("*").alias("stations"),
        *(
            F.expr(f"{bound}({axis}) AS {bound}_{axis}")
            for bound in ("min", "max")
            for axis in _AXES
        ),
    )
    if dense_pairs is not None:
        parents = dense_pairs.selectExpr("cell AS parent", "other_cell AS other_parent")
        return parents.join(cells, "parent").join(
            _with_other_prefix(cells), "other_parent"
        )
    offsets = ", ".join(
        f"array{offset}" for offset in itertools.product((-1, 0, 1), repeat=len(_AXES))
    )
    neighbor_coords = ", ".join(
        f"shiftright(min_{axis}, {bits}) + step[{i}]" for i, axis in enumerate(_AXES)
    )
    return (
        cells.selectExpr("*", f"explode(array({offsets})) AS step")
        .selectExpr("*", f"concat_ws(':', {bits}, {neighbor_coords}) AS other_cell")
        .join(_with_other_prefix(cells), "other_cell")
    )


def _classify_cell_pairs(pairs: DataFrame) -> DataFrame:
    """Prune cell pairs outside the radius and label the rest `near` (entirely within it), `few` or `crowded`."""
    min_distance = "greatest(min_{0} - other_max_{0}, other_min_{0} - max_{0}, 0)"
    max_distance = "greatest(max_{0} - other_min_{0}, other_max_{0} - min_{0})"
    label = (
        F.when(_is_within_radius(max_distance), "near")
        .when(
            F.col("stations").cast("double") * F.col("other_stations")
            <= MAX_PAIRS_PER_CELL_PAIR,
            "few",
        )
        .otherwise("crowded")
    )
    return pairs.filter(_is_within_radius(min_distance)).select(
        "cell", "other_cell", label.alias("verdict")
    )


def _find_station_links(cell_pairs: DataFrame, station_cells: DataFrame) -> DataFrame:
    stations = station_cells.selectExpr("cell", _OWN_GROUP, *_AXES)
    return (
        cell_pairs.join(stations, "cell")
        .join(_with_other_prefix(stations), "other_cell")
        .filter(_is_within_radius("{0} - other_{0}"))
        .select("group", "other_group")
    )


def _is_within_radius(delta_template: str) -> Column:
    """Check whether a distance is at most the radius, given a SQL template for its component along axis `{0}`."""
    return (
        F.expr(" + ".join(f"pow({delta_template.format(axis)}, 2)" for axis in _AXES))
        <= 4.0**_REACH_BITS
    )
