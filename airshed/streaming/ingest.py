"""Streaming versions of the producer and collector jobs.

There is no watermark: late data is always accepted, so stateful jobs retain their state indefinitely. State rows
are narrow and stored on disk.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airshed.functions.clock import SECONDS_PER_HOUR, MICROSECONDS_PER_SECOND, utc_date
from airshed.functions.json_text import is_json
from airshed.operators.envelopes import (
    PROVIDER_TIME_FIELD,
    drop_incomplete,
    filter_json_files,
    extract_observations,
    parse_envelopes,
    project_weather,
)
from airshed.operators.responses import union_endpoint_logs, envelope_json
from airshed.schema import (
    LONG,
    READING_TYPES,
    STRING,
    TIMESTAMP,
    WEATHER_COLUMNS,
    make_struct,
)
from airshed.sources.landing import write_landing_folder
from airshed.sources.tables import append_once, create_empty_df, read_load
from airshed.streaming.runner import (
    append_to_table,
    batch_time,
    cached,
    first_seen_in_this_batch,
    for_each_batch,
    state_on_disk,
)

PAIRING_WINDOW_SECONDS = SECONDS_PER_HOUR

PAIRS_SCHEMA = make_struct(
    poll_id=LONG,
    station_id=LONG,
    time_epoch=LONG,
    paired_at=TIMESTAMP,
    weather_body=STRING,
    air_body=STRING,
)
_RESPONSES_SCHEMA = make_struct(
    poll_id=LONG,
    endpoint=STRING,
    station_id=LONG,
    poll_epoch=LONG,
    logged_at=TIMESTAMP,
    body=STRING,
)
PROVIDER_UPDATES_SCHEMA = make_struct(
    station_id=LONG,
    weather_dt=LONG,
    **{name: READING_TYPES[name] for name in WEATHER_COLUMNS},
)


def collect(files: DataFrame, history_path: str, drain: bool = False) -> StreamingQuery:
    """Flatten each incoming file exactly once into a history table partitioned by UTC poll date."""
    observations = extract_observations(files).withColumn(
        "obs_date", utc_date(F.col("time_epoch"))
    )
    return append_to_table(observations, history_path, drain, partition_by=["obs_date"])


def pair_responses(
    weather: DataFrame,
    air: DataFrame,
    pairs_path: str,
    landing_folder: str,
    drain: bool = False,
) -> StreamingQuery:
    """Join two response streams on poll ID, append the pairs to a table and land each as an envelope.

    A poll is paired once both endpoints have returned JSON, in either order, provided the responses were logged
    at most an hour apart. Duplicates are ignored.

    The state store holds only batch timestamps for each side of a poll, not response bodies. Responses still
    unpaired at the end of a micro-batch are buffered in a table under its timestamp and read back for pairing.
    """
    responses = (
        union_endpoint_logs(weather, air)
        .filter(is_json("body"))
        .select(*_RESPONSES_SCHEMA.names)
    )
    is_weather = F.col("endpoint") == "weather"
    arrived_at = F.col("arrived")
    arrival_times = [F.when(is_weather, arrived_at), F.when(~is_weather, arrived_at)]
    poll_updates = (
        responses.withColumn("arrived", batch_time())
        .groupBy("poll_id")
        .agg(
            (
                first_seen_in_this_batch(arrival_times[0])
                | first_seen_in_this_batch(arrival_times[1])
            ).alias("is_news"),
            (
                F.min(arrival_times[0]).isNotNull()
                & F.min(arrival_times[1]).isNotNull()
            ).alias("is_complete"),
            F.unix_micros(F.min(arrived_at)).alias("first_batch"),
        )
        .filter("is_news")
    )
    unpaired_path = f"{pairs_path}/_waiting"

    def write_batch(batch_df: DataFrame, load_id: str) -> bool:
        with cached(batch_df):
            new_responses = batch_df.filter("is_news IS NULL").select(
                *_RESPONSES_SCHEMA.names
            )
            completed_polls = batch_df.filter("is_complete")
            _write_unpaired_responses(
                new_responses, batch_df.filter("NOT is_complete"), unpaired_path
            )
            candidate_responses = new_responses.unionByName(
                _read_unpaired_responses(completed_polls, unpaired_path)
            )
            append_once(
                _filter_by_polls(_build_pairs(candidate_responses), completed_polls),
                pairs_path,
                load_id,
            )
        stored_pairs = read_load(
            batch_df.sparkSession, pairs_path, load_id, PAIRS_SCHEMA
        )
        write_landing_folder(
            stored_pairs.select(envelope_json().alias("envelope")),
            landing_folder,
            load_id,
        )
        return True

    combined_df = poll_updates.withColumn(
        "this_batch", F.unix_micros(batch_time())
    ).unionByName(responses, allowMissingColumns=True)
    with state_on_disk(weather.sparkSession):
        return for_each_batch(combined_df, pairs_path, drain, write_batch)


def track_provider_updates(
    files: DataFrame, path: str, drain: bool = False
) -> StreamingQuery:
    """Deduplicate the provider's weather updates across polls and append each to a table exactly once."""
    readings = project_weather(
        parse_envelopes(filter_json_files(files)), PROVIDER_TIME_FIELD
    )
    readings = drop_incomplete(readings, ("time_epoch", *WEATHER_COLUMNS)).withColumns(
        {"weather_dt": F.col("time_epoch"), "arrived": batch_time()}
    )
    updates = readings.groupBy(*PROVIDER_UPDATES_SCHEMA.names).agg(
        first_seen_in_this_batch(F.col("arrived")).alias("is_new")
    )
    new_updates = updates.filter("is_new").select(*PROVIDER_UPDATES_SCHEMA.names)
    with state_on_disk(files.sparkSession):
        return for_each_batch(
            new_updates,
            path,
            drain,
            lambda batch_df, load_id: append_once(batch_df, path, load_id),
        )


def _write_unpaired_responses(
    responses: DataFrame, unpaired_polls: DataFrame, path: str
) -> None:
    """Buffer the responses for `unpaired_polls`, using the batch timestamp as the load ID."""
    for poll in unpaired_polls.take(1):
        append_once(
            _filter_by_polls(responses, unpaired_polls), path, str(poll.this_batch)
        )


def _read_unpaired_responses(completed_polls: DataFrame, path: str) -> DataFrame:
    """Read the responses buffered by the earlier micro-batches in which `completed_polls` first appeared."""
    batch_times = (
        completed_polls.filter("first_batch != this_batch")
        .select("first_batch")
        .distinct()
        .collect()
    )
    spark = completed_polls.sparkSession
    load_paths = [f"{path}/load={load_id}" for (load_id,) in batch_times]
    return (
        spark.read.schema(_RESPONSES_SCHEMA).parquet(*load_paths)
        if load_paths
        else create_empty_df(spark, _RESPONSES_SCHEMA)
    )


def _filter_by_polls(df: DataFrame, polls: DataFrame) -> DataFrame:
    return df.join(polls.select("poll_id").hint("merge"), "poll_id", "semi")


def _build_pairs(responses: DataFrame) -> DataFrame:
    """Pair each poll's weather and air responses within the pairing window, returning `PAIRS_SCHEMA` rows."""
    is_weather = F.col("endpoint") == "weather"
    response = F.struct("station_id", "poll_epoch", "logged_at", "body")
    polls = responses.groupBy("poll_id").agg(
        F.first(F.when(is_weather, response), ignorenulls=True).alias("weather"),
        F.first(F.when(~is_weather, response), ignorenulls=True).alias("air"),
    )
    gap_micros = F.abs(
        F.unix_micros("weather.logged_at") - F.unix_micros("air.logged_at")
    )
    return polls.filter(
        gap_micros <= PAIRING_WINDOW_SECONDS * MICROSECONDS_PER_SECOND
    ).select(
        "poll_id",
        "weather.station_id",
        F.col("weather.poll_epoch").alias("time_epoch"),
        F.greatest("weather.logged_at", "air.logged_at").alias("paired_at"),
        F.col("weather.body").alias("weather_body"),
        F.col("air.body").alias("air_body"),
    )
