"""Plans for station, country, regional and network-wide reports."""

from pyspark.sql import DataFrame, SparkSession

from airshed.jobs import regional, reports
from airshed.sources.dataset import history, landed_files, stations


def latest_air_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest air quality reading for each station."""
    return reports.latest_air_quality(
        history(spark, data_dir), stations(spark, data_dir)
    )


def daily_station_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weather and air quality by station and local date."""
    return reports.daily_report(history(spark, data_dir), stations(spark, data_dir))


def diurnal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's mean readings by local hour of day."""
    return reports.diurnal_profile(history(spark, data_dir), stations(spark, data_dir))


def worst_stations_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten stations with the worst air quality per country and day."""
    return reports.rank_worst_stations(
        history(spark, data_dir), stations(spark, data_dir)
    )


def network_aqi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count station-hours in each AQI class by country and day, with country and network totals."""
    return reports.network_rollup(history(spark, data_dir), stations(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson and Spearman correlations between weather features, pollutants and AQI."""
    return reports.feature_correlations(history(spark, data_dir))


def pollution_by_condition_and_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each station's particulate matter levels by weather condition and wind direction."""
    return reports.pollution_by_condition_and_wind(landed_files(spark, data_dir))


def approx_pollutant_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate pollutant quantiles per country."""
    return reports.pollutant_quantiles(
        history(spark, data_dir), stations(spark, data_dir)
    )


def approx_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct counts of readings and stations."""
    return reports.estimate_distinct_readings(history(spark, data_dir))


def neighbour_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's hourly mean PM2.5 with that of the stations within 25 km."""
    return regional.compare_with_neighbours(
        history(spark, data_dir), stations(spark, data_dir)
    )


def pollution_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of nearby stations with poor air quality on the same day."""
    return regional.find_pollution_zones(
        history(spark, data_dir), stations(spark, data_dir)
    )


def cluster_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the stations into five clusters by climate and pollution profile."""
    return regional.cluster_stations(history(spark, data_dir))
