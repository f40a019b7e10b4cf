"""Parse landed files and flatten them into readings.

Every step is a stateless, row-level transformation with no shuffle, so batch and streaming jobs share them.
Columns that a step does not use, such as the file's name and modification time, pass through.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from airshed.functions.json_text import is_one_line, parse_object
from airshed.functions.validity import all_present
from airshed.schema import ENVELOPE_SCHEMA, OBSERVATIONS_SCHEMA, POLLUTANTS, READING

# The two fields that can supply a reading's event time. Neither is used as a fallback for the other.
POLL_TIME_FIELD = "timestamp"
PROVIDER_TIME_FIELD = "weather.dt"

# Field paths by output column: weather paths are relative to the envelope, air paths to an air list element.
WEATHER_PATHS = {
    "temp": "weather.main.temp",
    "humidity": "weather.main.humidity",
    "pressure": "weather.main.pressure",
    "wind_speed": "weather.wind.speed",
    "cloudiness": "weather.clouds.all",
}
AIR_PATHS = {"aqi": "main.aqi"} | {name: f"components.{name}" for name in POLLUTANTS}

_IS_COMPLETE_ELEMENT = "element -> " + all_present(
    f"element.{path}" for path in AIR_PATHS.values()
)


def has_json_extension() -> Column:
    """Check whether the file name ends in `.json`, which excludes backups, notes and temporary files."""
    return F.col("file_name").endswith(".json")


def filter_json_files(files: DataFrame) -> DataFrame:
    """Keep only the files named `*.json`."""
    return files.filter(has_json_extension())


def parse_envelopes(
    files: DataFrame, schema: StructType = ENVELOPE_SCHEMA
) -> DataFrame:
    """Parse `content` into `envelope`, which is null unless the content is one single-line JSON object.

    Input that already has an `envelope` with this schema is returned as is, so steps can reuse a persisted parse.
    """
    if StructField("envelope", schema) in files.schema.fields:
        return files
    envelope = F.when(is_one_line("content"), parse_object("content", schema))
    # Without the explode, the optimizer would inline this expression into each filter and re-parse the JSON.
    return files.select("*", F.explode(F.array(envelope)).alias("envelope"))


def project_weather(
    envelopes: DataFrame, time_field: str = POLL_TIME_FIELD
) -> DataFrame:
    """Add `time_epoch`, read from `time_field`, and the five weather columns."""
    paths = {"time_epoch": time_field} | WEATHER_PATHS
    return envelopes.selectExpr(
        "*", *(f"envelope.{path} AS {name}" for name, path in paths.items())
    )


def explode_air(envelopes: DataFrame) -> DataFrame:
    """Explode the air list into `element` and its position `air_pos`. A null or empty list yields no rows."""
    return envelopes.select(
        "*", F.posexplode("envelope.air.list").alias("air_pos", "element")
    )


def project_pollutants(elements: DataFrame) -> DataFrame:
    """Add the AQI and the five pollutant columns from `element`."""
    return elements.selectExpr(
        "*", *(f"element.{path} AS {name}" for name, path in AIR_PATHS.items())
    )


def drop_incomplete(df: DataFrame, columns: Sequence[str] = READING) -> DataFrame:
    """Drop rows with a null or NaN in any of `columns`. Infinite values are kept."""
    return df.dropna(subset=list(columns))


def air_element_count() -> Column:
    """Return the length of the air list, including null elements, or null if the list is missing."""
    return F.array_size("envelope.air.list")


def envelope_rejection_reason() -> Column:
    """Return the rejection reason for `envelope`, or null if it yields at least one complete row."""
    has_weather = all_present(f"envelope.{path}" for path in WEATHER_PATHS.values())
    return F.expr(f"""
        CASE WHEN envelope IS NULL THEN 'malformed'
             WHEN envelope.{POLL_TIME_FIELD} IS NULL THEN 'no_timestamp'
             WHEN NOT {has_weather} THEN 'bad_weather'
             WHEN coalesce(array_size(envelope.air.list), 0) = 0 THEN 'no_air'
             WHEN NOT exists(envelope.air.list, {_IS_COMPLETE_ELEMENT}) THEN 'bad_air'
        END""")


def flatten(envelopes: DataFrame, time_field: str = POLL_TIME_FIELD) -> DataFrame:
    """Flatten envelopes to one row per complete air element, with the twelve reading columns."""
    return drop_incomplete(
        project_pollutants(explode_air(project_weather(envelopes, time_field)))
    )


def first_complete_row(
    envelopes: DataFrame, time_field: str = POLL_TIME_FIELD
) -> DataFrame:
    """Return each envelope's first complete row, which is not necessarily at position 0."""
    first_complete = f"slice(filter(envelope.air.list, {_IS_COMPLETE_ELEMENT}), 1, 1)"
    elements = project_weather(envelopes, time_field).selectExpr(
        "*", f"explode({first_complete}) AS element"
    )
    return drop_incomplete(project_pollutants(elements))


def extract_observations(files: DataFrame) -> DataFrame:
    """Extract observation history rows from landed files."""
    return flatten(parse_envelopes(filter_json_files(files))).select(
        *OBSERVATIONS_SCHEMA.names
    )


def extract_points(files: DataFrame) -> DataFrame:
    """Replace each landed file's `content` with its *point*, defined as its first complete row."""
    passthrough_cols = [name for name in files.columns if name != "content"]
    return first_complete_row(parse_envelopes(filter_json_files(files))).select(
        *passthrough_cols, *READING
    )


def extract_nullable_points(files: DataFrame) -> DataFrame:
    """Like `extract_points`, but keep files that have no point as rows with some reading values missing."""
    passthrough_cols = [name for name in files.columns if name != "content"]
    first_complete = F.expr(
        f"explode(array(get(filter(envelope.air.list, {_IS_COMPLETE_ELEMENT}), 0)))"
    )
    elements = project_weather(parse_envelopes(filter_json_files(files))).withColumn(
        "element", first_complete
    )
    return project_pollutants(elements).select(*passthrough_cols, *READING)
