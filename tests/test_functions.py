import datetime
import math
import random

import pytest
from pyspark.sql import functions as F

from airshed.functions import aqi, clock, weather
from airshed.functions.formatting import format_fixed_decimals
from airshed.schema import DOUBLE, INT, LONG, STRING, make_struct
from tests.made_up import frame


def evaluate(spark, data_type, values, *columns):
    """Evaluate the column expressions for each input value, exposed as column `x`."""
    rows = (
        frame(spark, make_struct(x=data_type), ({"x": value} for value in values))
        .select(*columns)
        .collect()
    )
    return [tuple(row) if len(columns) > 1 else row[0] for row in rows]


def test_aqi_classes_round_half_to_even_without_clamping(spark):
    expected = {
        0.5: (0, "Unknown", "Unknown", "0 (Unknown)"),
        0.51: (1, "Good", "Unknown", "1 (Good)"),
        1.5: (2, "Fair", "Unknown", "2 (Fair)"),
        2.0: (2, "Fair", "Fair", "2 (Fair)"),
        2.5: (2, "Fair", "Unknown", "2 (Fair)"),
        3.0: (3, "Moderate", "Moderate", "3 (Moderate)"),
        3.5: (4, "Poor", "Unknown", "4 (Poor)"),
        4.5: (4, "Poor", "Unknown", "4 (Poor)"),
        5.49: (5, "Very Poor", "Unknown", "5 (Very Poor)"),
        5.5: (6, "Unknown", "Unknown", "6 (Unknown)"),
        **dict.fromkeys([None, math.nan, math.inf], (None, "Unknown", "Unknown", None)),
    }
    functions = (aqi.aqi_class, aqi.aqi_label, aqi.strict_aqi_label, aqi.aqi_display)
    columns = [function(F.col("x")) for function in functions]
    assert evaluate(spark, DOUBLE, expected, *columns) == list(expected.values())


@pytest.mark.parametrize("decimals, sign", [(0, ""), (1, ""), (2, ""), (1, "+")])
def test_fixed_decimals_match_python(spark, decimals, sign):
    rng = random.Random(0)
    values = [step / 1000 for step in range(-5000, 5001)]
    values += [
        rng.uniform(-1, 1) * 10.0**power for power in range(-20, 19) for _ in range(50)
    ]
    values += [
        26.25,
        32.15,
        62.5,
        1234.5,
        -0.0,
        2.0**50 + 0.25,
        2.0**50 + 1.5,
        math.inf,
        -math.inf,
        math.nan,
    ]
    formatted = evaluate(
        spark, DOUBLE, values, format_fixed_decimals("x", decimals, signed=bool(sign))
    )
    assert formatted == [f"{value:{sign}.{decimals}f}" for value in values]


def test_dates_and_hours_are_utc_before_and_after_unix_epoch(spark):
    epochs = [-86401, -86400, -1, 0, 3599, 3600, 1_709_251_199, 1_709_251_200]
    x = F.col("x")
    datetimes = [
        datetime.datetime.fromtimestamp(epoch, datetime.UTC) for epoch in epochs
    ]
    expected = [
        (dt.date(), dt.replace(minute=0, second=0).timestamp()) for dt in datetimes
    ]
    assert (
        evaluate(
            spark, LONG, epochs, clock.utc_date(x), F.unix_seconds(clock.hour_start(x))
        )
        == expected
    )


def test_wind_sectors_wrap_around_north(spark):
    expected = {
        22: "N",
        23: "NE",
        67: "NE",
        68: "E",
        337: "NW",
        338: "N",
        405: "NE",
        -90: "W",
        None: "unknown",
    }
    assert evaluate(spark, INT, expected, weather.wind_sector(F.col("x"))) == list(
        expected.values()
    )


def test_sky_conditions_ignore_case_and_padding(spark):
    expected = {" Light RAIN ": "light rain", "  ": "unknown", None: "unknown"}
    assert evaluate(spark, STRING, expected, weather.sky_condition(F.col("x"))) == list(
        expected.values()
    )
