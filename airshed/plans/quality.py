"""Data quality checks for files, values, endpoints and stations."""

from pyspark.sql import DataFrame, SparkSession

from airshed.jobs import quality, tracing
from airshed.jobs.ingest import read_history
from airshed.sources.dataset import history, landed_files, read_request_logs, stations
from airshed.sources.workspace import scratch_path


def quarantine_bad_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the landed files that the collector rejects and return each with its rejection reason."""
    quarantined_df = quality.quarantine_files(
        landed_files(spark, data_dir), scratch_path(spark, "quarantine")
    )
    return quarantined_df.select("file_id", "station_id", "file_name", "reason")


def validate_observation_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the history into clean and quarantine tables, and return the out-of-range values."""
    quarantine_path = scratch_path(spark, "quarantine")
    quality.split_by_ranges(
        history(spark, data_dir), scratch_path(spark, "clean"), quarantine_path
    )
    return quality.find_range_violations(read_history(spark, quarantine_path))


def endpoint_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly failure counts and latency for the weather and air endpoints."""
    return quality.endpoint_health(*read_request_logs(spark, data_dir))


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types in each endpoint's responses."""
    return quality.profile_response_fields(*read_request_logs(spark, data_dir))


def provider_clock_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare provider, poll and landing timestamps per station."""
    return quality.audit_timestamps(landed_files(spark, data_dir))


def polling_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find polling gaps in each station's history."""
    return quality.find_polling_outages(
        history(spark, data_dir), stations(spark, data_dir)
    )


def station_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which stations are live, are stale, have never reported or are missing from the stations table."""
    return quality.station_freshness(
        history(spark, data_dir), stations(spark, data_dir)
    )


def trace_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each logged poll to its final status: unpaired, unparseable, quarantined or collected."""
    return tracing.trace_poll_lineage(
        *read_request_logs(spark, data_dir), scratch_path(spark, "trace")
    )
