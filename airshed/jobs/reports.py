"""Weather and air quality reports at station, country and network level."""

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.aqi import AQI_LABELS, aqi_label, is_valid_aqi, is_poor
from airshed.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    as_timestamp,
    period_start,
    utc_date,
)
from airshed.functions.json_text import text_value
from airshed.functions.validity import is_plausible
from airshed.functions.weather import sky_condition, wind_sector
from airshed.operators.envelopes import (
    first_complete_row,
    filter_json_files,
    parse_envelopes,
)
from airshed.operators.joins import join_lookup
from airshed.operators.ranks import unpivot_columns, rank_values
from airshed.operators.series import history_points, latest, plausible_points
from airshed.schema import (
    EXTENDED_ENVELOPE_SCHEMA,
    FEATURES,
    MEASUREMENTS,
    POLLUTANTS,
    TIME_ORDER,
)
from airshed.sources.workspace import materialize

DEFAULT_TOP_N = 10

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# 2**15 HyperLogLog registers give distinct counts a standard error of about 0.6%.
DISTINCT_SKETCH_BITS = 15


def latest_air_quality(history: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the latest AQI and particulate levels per station, including those missing from `stations`."""
    points = history_points(history).select(
        "station_id", *TIME_ORDER, "aqi", "pm2_5", "pm10"
    )
    return (
        latest(points)
        .join(stations, "station_id", "left")
        .select(
            "station_id",
            "station_name",
            "country",
            "file_id",
            as_timestamp("time_epoch").alias("time"),
            "aqi",
            aqi_label(F.col("aqi")).alias("aqi_label"),
            "pm2_5",
            "pm10",
        )
    )


def daily_report(history: DataFrame, stations: DataFrame) -> DataFrame:
    """Aggregate readings by station and local date.

    Daily means average the hourly means, so each hour has equal weight regardless of polling frequency.
    `usual_aqi` is the most frequent AQI, with ties broken by the highest value.
    """
    mean_cols = ("temp", "pm2_5", "pm10")
    day_keys = ["station_id", "local_date"]
    partial_aggs = (
        _valid_points_with_local_time(history, stations)
        .groupBy(*day_keys, "local_hour", "aqi")
        .agg(
            F.count("*").alias("points"),
            F.min("temp").alias("min_temp"),
            F.max("temp").alias("max_temp"),
            *(F.sum(name).alias(name) for name in mean_cols),
        )
    )
    partial_aggs = partial_aggs.repartition(*day_keys).withColumns(
        {
            "hour_points": F.sum("points").over(
                Window.partitionBy(*day_keys, "local_hour")
            ),
            "aqi_points": F.sum("points").over(Window.partitionBy(*day_keys, "aqi")),
        }
    )

    def count_distinct_hours(condition: Column) -> Column:
        return F.bit_count(
            F.bit_or(F.when(condition, F.expr("shiftleft(1, local_hour)")).otherwise(0))
        )

    hours_covered = count_distinct_hours(F.lit(True))
    return partial_aggs.groupBy(*day_keys).agg(
        F.sum("points").alias("points"),
        hours_covered.alias("hours_covered"),
        count_distinct_hours(is_poor(F.col("aqi"))).alias("poor_hours"),
        F.min("min_temp").alias("min_temp"),
        F.max("max_temp").alias("max_temp"),
        *(
            (F.sum(F.col(name) / F.col("hour_points")) / hours_covered).alias(
                f"mean_{name}"
            )
            for name in mean_cols
        ),
        F.max("aqi").alias("max_aqi"),
        F.max_by("aqi", F.struct("aqi_points", "aqi")).alias("usual_aqi"),
    )


def diurnal_profile(history: DataFrame, stations: DataFrame) -> DataFrame:
    """Average readings by station and local hour, weighting each date equally regardless of polling frequency."""
    mean_cols = ("temp", "pm2_5", "no2", "o3")
    return (
        _valid_points_with_local_time(history, stations)
        .groupBy("station_id", "local_hour", "local_date")
        .agg(*(F.avg(name).alias(name) for name in mean_cols))
        .groupBy("station_id", "local_hour")
        .agg(
            F.count("*").alias("days"),
            *(F.avg(name).alias(f"mean_{name}") for name in mean_cols),
        )
    )


def rank_worst_stations(
    history: DataFrame, stations: DataFrame, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the `top_n` most polluted stations per country and UTC date, ranked by mean AQI, then peak PM2.5."""
    station_days = (
        plausible_points(history)
        .groupBy("station_id", utc_date(F.col("time_epoch")).alias("obs_date"))
        .agg(
            F.count("*").alias("points"),
            F.avg("aqi").alias("mean_aqi"),
            F.max("pm2_5").alias("max_pm2_5"),
        )
    )
    rank_window = Window.partitionBy("country", "obs_date").orderBy(
        F.desc("mean_aqi"), F.desc("max_pm2_5"), "station_id"
    )
    return (
        _with_country(station_days, stations)
        .withColumn("rank_no", F.row_number().over(rank_window))
        .filter(F.col("rank_no") <= top_n)
        .select(
            "obs_date",
            "station_id",
            "country",
            "rank_no",
            "points",
            "mean_aqi",
            "max_pm2_5",
        )
    )


def network_rollup(history: DataFrame, stations: DataFrame) -> DataFrame:
    """Count station-hours per AQI class by country and UTC date, with country subtotals and a network total.

    Each hour is assigned its worst class. `grain` distinguishes total rows from groups with a null country.
    """
    aqi_by_column = {
        f"{label.lower().replace(' ', '_')}_hours": aqi
        for aqi, label in AQI_LABELS.items()
    }
    station_days = (
        history_points(history)
        .filter(is_valid_aqi(F.col("aqi")))
        .groupBy(
            "station_id",
            period_start(F.col("time_epoch"), SECONDS_PER_HOUR).alias("hour"),
        )
        .agg(F.max("aqi").alias("aqi"))
        .groupBy("station_id", utc_date(F.col("hour")).alias("obs_date"))
        .agg(
            F.count("*").alias("station_hours"),
            *(
                F.count_if(F.col("aqi") == aqi).alias(name)
                for name, aqi in aqi_by_column.items()
            ),
        )
    )
    grain = F.when(F.grouping("country") == 1, "network").when(
        F.grouping("obs_date") == 1, "country"
    )
    count_cols = ["station_hours", *aqi_by_column]
    return (
        _with_country(station_days, stations)
        .rollup("country", "obs_date")
        .agg(
            grain.otherwise("country_day").alias("grain"),
            F.count_distinct("station_id").alias("station_count"),
            *(F.sum(name).alias(name) for name in count_cols),
        )
        .select("grain", "country", "obs_date", "station_count", *count_cols)
    )


def feature_correlations(history: DataFrame) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations across the ten features and the AQI.

    Ranks are exact, and ties get their average rank. Ranks are computed from counts per distinct value, so even
    a heavily repeated value adds only one row to the ranking.
    """
    columns = sorted(MEASUREMENTS)
    points = materialize(plausible_points(history).select("file_id", *columns))
    unpivoted = unpivot_columns(points, ["file_id"], columns, "name")
    counts = materialize(unpivoted.groupBy("name", "value").count())

    # Centre values and ranks so that correlations reduce to sums of products, avoiding catastrophic cancellation.
    # Clamp each mean to [min, max] so that a constant column has exactly zero variance.
    mean = F.sum(F.col("value") * F.col("count")) / F.sum("count")
    means = dict(
        counts.groupBy("name")
        .agg(F.least(F.greatest(mean, F.min("value")), F.max("value")))
        .collect()
    )
    centred_values = points.select(
        *((F.col(name) - means.get(name, 0.0)).alias(name) for name in columns)
    )
    centred_rank = F.col("last_rank") - (F.col("count") + F.col("total")) / 2
    ranks = materialize(
        rank_values(counts, ["name"]).select(
            "name", "value", centred_rank.alias("rank")
        )
    )
    centred_ranks = (
        join_lookup(unpivoted, ranks, ["name", "value"], ["file_id"])
        .groupBy("file_id")
        .agg(
            *(
                F.max(F.when(F.col("name") == name, F.col("rank"))).alias(name)
                for name in columns
            )
        )
    )
    correlations = _pairwise_correlations(
        centred_values, columns, "pearson"
    ).unionByName(
        _pairwise_correlations(centred_ranks, columns, "spearman"),
        allowMissingColumns=True,
    )
    return correlations.groupBy("column_a", "column_b", "points").agg(
        F.max("pearson").alias("pearson"), F.max("spearman").alias("spearman")
    )


def pollution_by_condition_and_wind(files: DataFrame) -> DataFrame:
    """Aggregate particulate levels by station, sky condition and wind sector to help locate pollution sources."""
    points = first_complete_row(
        parse_envelopes(filter_json_files(files), EXTENDED_ENVELOPE_SCHEMA)
    ).filter(is_plausible())
    sky = sky_condition(text_value(F.get("envelope.weather.weather", 0)["main"]))
    sector = wind_sector(F.col("envelope.weather.wind.deg"))
    return points.groupBy("station_id", sky.alias("sky"), sector.alias("sector")).agg(
        F.count("*").alias("points"),
        F.count_if(is_poor(F.col("aqi"))).alias("poor_points"),
        *(
            F.avg(name).alias(f"mean_{name}")
            for name in ("wind_speed", "pm2_5", "pm10")
        ),
    )


def pollutant_quantiles(history: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the exact min and max and the approximate quantiles of each pollutant per country."""
    countries = stations.select("station_id", "country")
    points = join_lookup(
        plausible_points(history),
        countries,
        ["station_id"],
        ["file_id"],
        "left",
        like=history,
    )
    pollutant_stats = (
        F.struct(
            F.lit(name).alias("pollutant"),
            F.min(name).alias("min_value"),
            F.percentile_approx(
                name, list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("estimates"),
            F.max(name).alias("max_value"),
        )
        for name in POLLUTANTS
    )
    quantile_cols = (
        F.col("estimates")[position].alias(name)
        for position, name in enumerate(QUANTILES)
    )
    return (
        points.groupBy("country")
        .agg(F.count("*").alias("points"), F.array(*pollutant_stats).alias("figures"))
        .select("country", "points", F.inline("figures"))
        .select(
            "country", "pollutant", "points", "min_value", *quantile_cols, "max_value"
        )
    )


def estimate_distinct_readings(history: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct readings and stations by UTC date, to measure duplication.

    A single pass builds HyperLogLog sketches per date, which are then merged for the cumulative counts.
    """
    daily_sketches = history.groupBy(
        utc_date(F.col("time_epoch")).alias("obs_date")
    ).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(
            F.xxhash64("station_id", *FEATURES), DISTINCT_SKETCH_BITS
        ).alias("readings"),
        F.hll_sketch_agg("station_id", DISTINCT_SKETCH_BITS).alias("stations"),
    )
    running_window = Window.orderBy("obs_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily_sketches.select(
        "obs_date",
        "row_count",
        F.hll_sketch_estimate("readings").alias("readings"),
        F.hll_sketch_estimate("stations").alias("station_count"),
        F.hll_sketch_estimate(
            F.hll_union_agg(daily_sketches["readings"]).over(running_window)
        ).alias("readings_to_date"),
        F.hll_sketch_estimate(F.hll_union_agg("stations").over(running_window)).alias(
            "stations_to_date"
        ),
    )


def _valid_points_with_local_time(history: DataFrame, stations: DataFrame) -> DataFrame:
    """Return plausible points with `local_date` and `local_hour`, falling back to UTC if the offset is unknown."""
    offsets = stations.select("station_id", "utc_offset")
    points = join_lookup(
        plausible_points(history),
        offsets,
        ["station_id"],
        ["file_id"],
        "left",
        like=history,
    )
    local_epoch = F.col("time_epoch") + F.zeroifnull("utc_offset")
    return points.withColumns(
        {
            "local_date": utc_date(local_epoch),
            "local_hour": (
                F.pmod(local_epoch, F.lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR
            ).cast("int"),
        }
    )


def _with_country(station_days: DataFrame, stations: DataFrame) -> DataFrame:
    """Add `country` to rows already aggregated by station and day. It is null for unmatched stations."""
    return station_days.join(
        stations.select("station_id", "country"), "station_id", "left"
    )


def _pairwise_correlations(
    centred: DataFrame, columns: list[str], output_col: str
) -> DataFrame:
    """Return one row per pair of centred columns with their correlation, null if either has zero variance."""
    pairs = itertools.combinations_with_replacement(columns, 2)
    sums = centred.selectExpr(
        "count(*) AS points", *(f"sum({a} * {b}) AS {a}__{b}" for a, b in pairs)
    )
    structs_sql = ", ".join(
        f"('{a}' AS column_a, '{b}' AS column_b,"
        f" try_divide({a}__{b}, sqrt({a}__{a}) * sqrt({b}__{b})) AS {output_col})"
        for a, b in itertools.combinations(columns, 2)
    )
    return sums.selectExpr("points", f"inline(array({structs_sql}))")
