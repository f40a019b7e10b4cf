"""Build envelopes from the request logs of the weather and air endpoints."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.json_text import is_json, to_one_line

HTTP_OK = 200

_ENDPOINTS = ("weather", "air")


def union_endpoint_logs(weather: DataFrame, air: DataFrame) -> DataFrame:
    """Union the two logs, adding an `endpoint` column that identifies the source."""
    return weather.withColumn("endpoint", F.lit("weather")).unionByName(
        air.withColumn("endpoint", F.lit("air"))
    )


def envelope_json() -> Column:
    """Build the envelope JSON from `poll_id`, `station_id`, `time_epoch` and both response bodies."""
    return _json_object(
        poll_id=F.col("poll_id"),
        station_id=F.col("station_id"),
        timestamp=F.col("time_epoch"),
        weather=to_one_line("weather_body"),
        air=to_one_line("air_body"),
    )


def assemble_envelopes(weather: DataFrame, air: DataFrame) -> DataFrame:
    """Build a timestamped `envelope` for each poll where both endpoints returned JSON.

    The HTTP status is ignored, so JSON error responses are kept too.
    """
    polls = (
        _join_responses(weather, air)
        .filter(is_json("weather_body") & is_json("air_body"))
        .withColumnsRenamed(
            {"weather_station_id": "station_id", "weather_poll_epoch": "time_epoch"}
        )
    )
    return polls.select(
        "poll_id", "station_id", "time_epoch", envelope_json().alias("envelope")
    )


def assemble_legacy_envelopes(weather: DataFrame, air: DataFrame) -> DataFrame:
    """Build an `envelope` without a timestamp for every poll in either log, using `{}` for a failed request."""
    polls = _join_responses(weather, air)
    for endpoint in _ENDPOINTS:
        succeeded = (F.col(f"{endpoint}_status") == HTTP_OK) & is_json(
            f"{endpoint}_body"
        )
        polls = polls.withColumn(
            f"{endpoint}_body", F.when(succeeded, F.col(f"{endpoint}_body"))
        )
    bodies = {
        endpoint: F.coalesce(to_one_line(f"{endpoint}_body"), F.lit("{}"))
        for endpoint in _ENDPOINTS
    }
    return polls.select(
        "poll_id",
        F.coalesce("weather_station_id", "air_station_id").alias("station_id"),
        F.coalesce("weather_poll_epoch", "air_poll_epoch").alias("poll_epoch"),
        F.col("weather_body").isNull().alias("weather_failed"),
        F.col("air_body").isNull().alias("air_failed"),
        _json_object(**bodies).alias("envelope"),
    )


def prepend_json_fields(envelope: Column, **members: Column) -> Column:
    """Prepend `members` to a serialized, non-empty JSON object."""
    return F.concat(
        _unclosed_json_object(members), F.lit(","), F.substr(envelope, F.lit(2))
    )


def _join_responses(weather: DataFrame, air: DataFrame) -> DataFrame:
    """Return one row per poll with endpoint-prefixed columns such as `air_body`, null for a missing response.

    This performs a full outer join and deduplication in a single shuffle.
    """
    columns = (
        F.expr(
            f"first({name}) FILTER (WHERE endpoint = '{endpoint}') IGNORE NULLS AS {endpoint}_{name}"
        )
        for endpoint in _ENDPOINTS
        for name in ("station_id", "poll_epoch", "status", "body")
    )
    return union_endpoint_logs(weather, air).groupBy("poll_id").agg(*columns)


def _json_object(**members: Column) -> Column:
    """Build a JSON object from numbers and already serialized JSON strings, which are embedded verbatim."""
    return F.concat(_unclosed_json_object(members), F.lit("}"))


def _unclosed_json_object(members: dict[str, Column]) -> Column:
    pairs = [
        F.concat(F.lit(f'"{name}":'), value.cast("string"))
        for name, value in members.items()
    ]
    return F.concat(F.lit("{"), F.concat_ws(",", *pairs))
