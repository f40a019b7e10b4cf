"""Number formatting for dashboard cards."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal places per measurement on the current and legacy dashboards.
CARD_DECIMALS = {
    "temp": 1,
    "humidity": 0,
    "wind_speed": 1,
    "cloudiness": 0,
    "pm2_5": 1,
    "pm10": 1,
    "co": 2,
    "no2": 2,
    "o3": 2,
}
LEGACY_CARD_DECIMALS = {
    "temp": 1,
    "humidity": 1,
    "wind_speed": 1,
    "cloudiness": 0,
    "pm2_5": 1,
    "pm10": 1,
    "co": 2,
    "no2": 2,
}

# `format_number` only emits the digits needed to round-trip a double. In this range the requested decimals may
# exceed that precision while the integer part still fits a BIGINT, so the two parts are formatted separately.
_IS_LONG = "{size} >= pow(2, 40) AND {size} < pow(2, 63)"


def format_fixed_decimals(col_name: str, decimals: int, signed: bool = False) -> Column:
    """Format a column with a fixed number of decimal places and no thousands separator.

    The exact binary value is rounded half to even: 26.25 gives `26.2` and 2.675 gives `2.67`, whereas
    `format_string` would round both up. Small negative values keep their sign (`-0.0`), and infinities
    become `inf` and `-inf`. With `signed`, non-negative values and NaN are prefixed with `+`.
    """
    value = f"double({col_name})" if decimals else f"rint({col_name})"
    magnitude = f"abs({value})"
    pattern = "0." + "0" * decimals if decimals else "0"
    plus = "+" if signed else ""
    sign = f"if({value} < 0, '-', '{plus}')"
    fraction = f"CAST(format_number({magnitude} % 1, '{pattern}') AS DECIMAL({decimals + 1}, {decimals}))"
    return F.expr(f"""
        CASE WHEN isnan({value}) THEN '{plus}nan'
             WHEN {magnitude} = double('inf') THEN {sign} || 'inf'
             WHEN {_IS_LONG.format(size=magnitude)} THEN {sign} || string(bigint({magnitude}) + {fraction})
             ELSE format_number({value}, '{plus}{pattern};-{pattern}')
        END""")


def format_metrics(decimals_by_col: Mapping[str, int]) -> list[Column]:
    """Format each measurement as a string, keeping its column name."""
    return [
        format_fixed_decimals(name, decimals).alias(name)
        for name, decimals in decimals_by_col.items()
    ]
