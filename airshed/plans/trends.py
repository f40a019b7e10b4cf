"""Time series analysis of the stations' observation history."""

from pyspark.sql import DataFrame, SparkSession

from airshed.jobs import trends
from airshed.sources.dataset import history


def collapse_repeated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse consecutive duplicate readings into one row with a validity period."""
    return trends.collapse_consecutive_duplicates(history(spark, data_dir))


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes of Poor or Very Poor air quality, with their duration and peak."""
    return trends.find_pollution_episodes(history(spark, data_dir))


def rolling_pollutant_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 24-hour particulate matter means and 8-hour ozone means at each point."""
    return trends.rolling_means(history(spark, data_dir))


def aqi_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AQI class transition frequencies at lead times of 1, 6 and 24 hours."""
    return trends.aqi_transitions(history(spark, data_dir))


def resample_ten_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all stations to a common ten-minute grid."""
    return trends.resample(history(spark, data_dir))


def trend_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each station's chart series to at most 200 time buckets."""
    return trends.downsample(history(spark, data_dir))


def pollutant_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outlier pollutant readings far above their station's median."""
    return trends.detect_pollutant_spikes(history(spark, data_dir))
