"""Batch ingestion from request logs to the landing folder, and from landed files to the history table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.clock import utc_date
from airshed.functions.json_text import text_value
from airshed.operators.envelopes import (
    PROVIDER_TIME_FIELD,
    air_element_count,
    drop_incomplete,
    explode_air,
    flatten,
    filter_json_files,
    extract_observations,
    parse_envelopes,
    project_pollutants,
    project_weather,
)
from airshed.operators.joins import anti_join
from airshed.operators.responses import assemble_envelopes
from airshed.operators.series import distinct_rows
from airshed.schema import (
    AIR_COLUMNS,
    EXTENDED_ENVELOPE_SCHEMA,
    OBSERVATIONS_SCHEMA,
    ROW_KEY,
    WEATHER_COLUMNS,
)
from airshed.sources.folders import HadoopPath
from airshed.sources.landing import (
    read_landed_polls,
    read_landing_folder,
    write_landing_folder,
)
from airshed.sources.tables import read_parquet


def land(weather: DataFrame, air: DataFrame, folder: str) -> None:
    """Join each poll's two responses into an envelope and write it to the landing folder.

    Previously landed polls are skipped, so the job can be rerun incrementally as the logs grow. To find them, it
    reads only the part of the folder's index that covers the logs' time range.
    """
    landed_polls = read_landed_polls(weather.sparkSession, folder)
    if not landed_polls.isEmpty():
        min_epoch, max_epoch = weather.agg(
            F.min("poll_epoch"), F.max("poll_epoch")
        ).first()
        landed_polls = landed_polls.filter(
            F.col("timestamp").between(min_epoch, max_epoch)
        )
    write_landing_folder(
        anti_join(assemble_envelopes(weather, air), landed_polls, ["poll_id"]), folder
    )


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read a history table, returning an empty DataFrame if nothing has been ingested yet."""
    return read_parquet(spark, path, OBSERVATIONS_SCHEMA)


def append_history(df: DataFrame, path: str) -> None:
    """Append rows to a history table without deduplicating, matching columns by name."""
    _append(df.select(*OBSERVATIONS_SCHEMA.names), path)


def collect(files: DataFrame, history_path: str) -> None:
    """Append the complete rows from all `*.json` files to the history table, even if already ingested.

    Nothing is written if no files match. Use `append_new_rows` for an idempotent append.
    """
    if not filter_json_files(files).isEmpty():
        append_history(extract_observations(files), history_path)


def collect_folder(
    spark: SparkSession, folder: str, history_path: str, station_id: int = 0
) -> None:
    """Run `collect` on a folder of JSON files."""
    collect(read_landing_folder(spark, folder, station_id=station_id), history_path)


def append_new_rows(df: DataFrame, history_path: str) -> None:
    """Append rows whose (`file_id`, `air_pos`) key is not in the history table. Existing rows are never updated.

    Only the table's two key columns are read. Each file is committed atomically, so after an interruption the table
    is still readable and a rerun appends exactly the missing rows.
    """
    _append(
        anti_join(
            distinct_rows(df), read_history(df.sparkSession, history_path), ROW_KEY
        ),
        history_path,
    )


def scan(files: DataFrame) -> DataFrame:
    """Summarize each `*.json` file, valid or malformed, with its name and modification time."""
    return project_weather(parse_envelopes(filter_json_files(files))).select(
        "file_id",
        "station_id",
        "file_name",
        "modified_at",
        F.col("envelope").isNotNull().alias("is_envelope"),
        "time_epoch",
        F.col("envelope.weather.dt").alias("weather_dt"),
        *WEATHER_COLUMNS,
        air_element_count().alias("air_elements"),
    )


def flatten_with_provider_time(files: DataFrame) -> DataFrame:
    """Extract complete rows from all files using provider time, so envelopes without a poll timestamp are kept."""
    return flatten(parse_envelopes(files), PROVIDER_TIME_FIELD).select(
        *OBSERVATIONS_SCHEMA.names
    )


def extract_extended_fields(files: DataFrame) -> DataFrame:
    """Extract the fields that ingestion ignores from every envelope, including incomplete ones."""
    envelopes = parse_envelopes(
        filter_json_files(files), EXTENDED_ENVELOPE_SCHEMA
    ).filter(F.col("envelope").isNotNull())
    weather = F.col("envelope.weather")
    conditions = F.transform(
        weather["weather"], lambda condition: text_value(condition["main"])
    )
    components = F.get("envelope.air.list", 0)["components"]
    return envelopes.select(
        "file_id",
        "station_id",
        text_value(weather["name"]).alias("place_name"),
        weather["coord"]["lat"].alias("lat"),
        weather["coord"]["lon"].alias("lon"),
        weather["main"]["feels_like"].alias("feels_like"),
        weather["visibility"].alias("visibility"),
        weather["wind"]["deg"].alias("wind_deg"),
        weather["wind"]["gust"].alias("wind_gust"),
        weather["rain"]["1h"].alias("rain_1h"),
        F.array_join(conditions, ",").alias("conditions"),
        components["so2"].alias("so2"),
        components["nh3"].alias("nh3"),
    )


def get_latest_air_reports(files: DataFrame) -> DataFrame:
    """Return the most recently polled report for each station and measurement time.

    Frequent polling returns the same measurement many times, and the provider sometimes revises it. `reports` is
    the total number of reports and `versions` is the number of distinct sets of values.
    """
    reports = project_pollutants(
        explode_air(parse_envelopes(filter_json_files(files)))
    ).withColumns(
        {"air_dt": F.col("element.dt"), "polled": F.col("envelope.timestamp")}
    )
    recency = F.struct("polled", "file_id", (-F.col("air_pos")).alias("precedence"))
    versions = (
        drop_incomplete(reports, ("polled", "air_dt", *AIR_COLUMNS))
        .groupBy("station_id", "air_dt", *AIR_COLUMNS)
        .agg(F.max(recency).alias("recency"), F.count("*").alias("reports"))
    )
    return (
        versions.groupBy("station_id", "air_dt")
        .agg(
            F.max_by(F.struct("recency.file_id", *AIR_COLUMNS), "recency").alias(
                "winner"
            ),
            F.sum("reports").alias("reports"),
            F.count("*").alias("versions"),
        )
        .select("station_id", "air_dt", "winner.*", "reports", "versions")
    )


def _append(df: DataFrame, history_path: str) -> None:
    """Append using the table's existing layout: partitioned by date if compacted, otherwise unpartitioned."""
    table_dir = HadoopPath(df.sparkSession, history_path)
    if (table_dir / "_spark_metadata").exists():
        raise ValueError(
            f"{history_path} is written by a stream, and readers would not see appended rows"
        )
    writer = df.write
    if table_dir.has_match("obs_date=*"):
        writer = df.withColumn(
            "obs_date", utc_date(F.col("time_epoch"))
        ).write.partitionBy("obs_date")
    writer.mode("append").parquet(history_path)
