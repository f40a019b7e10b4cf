"""Data quality predicates for validating readings."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from airshed.schema import FEATURES, POLLUTANTS

# Physically possible values, bounds included: °C, %, hPa, m/s, %, the index, and µg/m³.
VALID_RANGES = {
    "temp": (-90, 60),
    "humidity": (0, 100),
    "pressure": (850, 1100),
    "wind_speed": (0, 120),
    "cloudiness": (0, 100),
    "aqi": (1, 5),
    **dict.fromkeys(POLLUTANTS, (0, math.inf)),
}


def all_present(col_names: Iterable[str]) -> str:
    """Build a SQL predicate checking that no given column or field is null or NaN. Infinity counts as present."""
    return (
        "("
        + " AND ".join(
            f"{name} IS NOT NULL AND NOT isnan({name})" for name in col_names
        )
        + ")"
    )


def has_finite_features() -> Column:
    """Check that no feature is infinite or NaN, as required for training."""
    magnitudes = ", ".join(f"abs(double({name}))" for name in FEATURES)
    return F.expr(f"greatest({magnitudes}) < double('inf')")


def is_plausible() -> Column:
    """Check whether a row is valid for statistics: finite features and no negative pollutant such as -9999."""
    return has_finite_features() & F.expr(f"least({', '.join(POLLUTANTS)}) >= 0")


def range_problem(name: str) -> Column:
    """Return `infinite`, `too_low` or `too_high` if the named measurement is out of range, otherwise null."""
    low, high = VALID_RANGES[name]
    return F.expr(f"""
        CASE WHEN abs(double({name})) = double('inf') THEN 'infinite'
             WHEN {name} < double('{low}') THEN 'too_low'
             WHEN {name} > double('{high}') THEN 'too_high'
        END""")
