"""Data quality jobs: rejected files, invalid values in accepted rows, and feed health."""

import json

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from airshed.functions.clock import (
    SECONDS_PER_HOUR,
    as_timestamp,
    hour_start,
    period_start,
)
from airshed.functions.json_text import mask_values, is_json, strip
from airshed.functions.validity import VALID_RANGES, range_problem
from airshed.operators.envelopes import (
    envelope_rejection_reason,
    has_json_extension,
    filter_json_files,
    parse_envelopes,
)
from airshed.operators.joins import join_lookup
from airshed.operators.responses import HTTP_OK, union_endpoint_logs
from airshed.operators.series import distinct_rows
from airshed.operators.slices import RangeSlices
from airshed.schema import LANDED_FILES_SCHEMA, STRING, TIME_ORDER, extend_struct
from airshed.sources.tables import read_parquet
from airshed.sources.workspace import materialize

QUARANTINED_FILES = extend_struct(LANDED_FILES_SCHEMA, reason=STRING)

DEFAULT_POLL_SECONDS = 15
OUTAGE_INTERVALS = 4
LATE_FILE_THRESHOLD_SECONDS = 60
STALE_THRESHOLD_SECONDS = 2 * SECONDS_PER_HOUR

_JSON_TYPES = {float: "number", str: "string", bool: "boolean", type(None): "null"}


def quarantine_files(files: DataFrame, path: str) -> DataFrame:
    """Write files that yield no collector rows to a new quarantine table with a `reason`, and return the table.

    Raises `RuntimeError` if the accepted and quarantined file counts do not add up to the input count.
    """
    is_empty = F.col("envelope").isNull() & (
        F.coalesce(strip("content"), F.lit("")) == ""
    )
    reason = (
        F.when(~has_json_extension(), "wrong_name")
        .when(is_empty, "empty")
        .otherwise(envelope_rejection_reason())
    )
    metrics = Observation()
    validated = parse_envelopes(files).select(
        *LANDED_FILES_SCHEMA.names, reason.alias("reason")
    )
    validated = validated.observe(
        metrics, F.count_if(F.col("reason").isNull()).alias("accepted")
    )
    validated.filter(F.col("reason").isNotNull()).write.parquet(path)

    quarantine = read_parquet(files.sparkSession, path, QUARANTINED_FILES)
    accepted = metrics.get.get("accepted", 0)
    rejected = quarantine.count()
    total = files.count()
    if accepted + rejected != total:
        raise RuntimeError(
            f"{accepted} accepted and {rejected} rejected files do not add up to {total}"
        )
    return quarantine


def split_by_ranges(history: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write distinct rows that pass all range checks to a new clean table, and the rest to a new quarantine table."""
    is_valid = F.coalesce(*map(range_problem, VALID_RANGES)).isNull()
    distinct_rows(history.filter(is_valid)).write.parquet(clean_path)
    distinct_rows(history.filter(~is_valid)).write.parquet(quarantine_path)


def find_range_violations(rows: DataFrame) -> DataFrame:
    """Return one row per out-of-range value, such as a sentinel, a temperature in kelvin or an infinity."""
    checks = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).cast("double").alias("value"),
            range_problem(name).alias("problem"),
        )
        for name in VALID_RANGES
    )
    violations = rows.select("*", F.inline(F.array(*checks))).filter(
        F.col("problem").isNotNull()
    )
    return violations.select(
        "file_id", "air_pos", "column_name", "station_id", "value", "problem"
    )


def endpoint_health(weather: DataFrame, air: DataFrame) -> DataFrame:
    """Compute request counts by outcome, unpaired requests and exact p95 latency per endpoint and UTC hour.

    The percentile comes from a per-millisecond histogram, whose size is bounded by the request timeout rather
    than the number of requests.
    """
    outcome = (
        F.when(F.col("status").isNull(), "no_answer")
        .when(F.col("status") != HTTP_OK, "http_errors")
        .when(is_json("body"), "succeeded")
        .otherwise("bad_bodies")
    )
    hour = hour_start(F.col("poll_epoch")).alias("hour_start")
    request = F.struct("endpoint", hour, "elapsed_ms", outcome.alias("outcome"))
    logs = union_endpoint_logs(weather, air).select("poll_id", request.alias("request"))
    # Duplicate log rows are identical, so each set holds at most one request per endpoint.
    polls = logs.groupBy("poll_id").agg(F.collect_set("request").alias("sides"))
    requests = polls.select(
        F.inline("sides"), (F.size("sides") == 1).alias("is_unpaired")
    )

    counters = {
        "requests": F.count("*"),
        **{
            name: F.count_if(F.col("outcome") == name)
            for name in ("succeeded", "no_answer", "http_errors", "bad_bodies")
        },
        "unpaired": F.count_if("is_unpaired"),
    }
    latency_histogram = requests.groupBy("endpoint", "hour_start", "elapsed_ms").agg(
        F.count("elapsed_ms").alias("timed"),
        *(count.alias(name) for name, count in counters.items()),
    )
    hour_window = Window.partitionBy("endpoint", "hour_start")
    reaches_p95 = (
        F.sum("timed").over(hour_window.orderBy("elapsed_ms")) * 100
        >= F.sum("timed").over(hour_window) * 95
    )
    return (
        latency_histogram.withColumn(
            "slow_ms", F.when(reaches_p95, F.col("elapsed_ms"))
        )
        .groupBy("endpoint", "hour_start")
        .agg(
            *(F.sum(name).alias(name) for name in counters),
            F.min("slow_ms").alias("p95_ms"),
        )
    )


def profile_response_fields(weather: DataFrame, air: DataFrame) -> DataFrame:
    """Profile each endpoint's fields and JSON types, with counts and first/last seen times, to detect schema drift.

    Response bodies have few distinct shapes, so they are aggregated by shape before parsing. A body nested too
    deeply to parse (thousands of levels) fails the job rather than being silently skipped.
    """

    @F.arrow_udf("array<array<string>>")
    def extract_fields_udf(bodies: pa.Array) -> pa.Array:
        return pa.array(
            map(_extract_field_types, bodies.to_pylist()),
            pa.list_(pa.list_(pa.string())),
        )

    logs = union_endpoint_logs(weather, air)
    responses = logs.select(
        "endpoint", "poll_id", "poll_epoch", mask_values("body").alias("shape")
    ).distinct()
    shapes = responses.groupBy("endpoint", "shape").agg(
        F.count("*").alias("responses"),
        F.min("poll_epoch").alias("first_epoch"),
        F.max("poll_epoch").alias("last_epoch"),
    )
    return (
        shapes.withColumn("field", F.explode(extract_fields_udf("shape")))
        .groupBy(
            "endpoint",
            F.col("field")[0].alias("path"),
            F.col("field")[1].alias("json_type"),
        )
        .agg(
            F.sum("responses").alias("responses"),
            F.min("first_epoch").alias("first_epoch"),
            F.max("last_epoch").alias("last_epoch"),
        )
    )


def audit_timestamps(files: DataFrame) -> DataFrame:
    """Report provider data staleness, out-of-order provider timestamps and late-arriving files per station.

    Ages that overflow a 64-bit integer are excluded from `mean_age` and `max_age`.
    """
    poll_epoch = F.col("envelope.timestamp")
    provider_epoch = F.col("envelope.weather.dt")
    landed_epoch = F.unix_seconds(
        F.col("modified_at") + F.expr("INTERVAL 999999 MICROSECONDS")
    )
    timestamps = materialize(
        parse_envelopes(filter_json_files(files))
        .filter(poll_epoch.isNotNull() & provider_epoch.isNotNull())
        .select(
            "station_id",
            "file_id",
            poll_epoch.alias("time_epoch"),
            provider_epoch.alias("provided"),
            (landed_epoch - LATE_FILE_THRESHOLD_SECONDS > poll_epoch).alias("is_late"),
        )
    )
    flagged = RangeSlices(timestamps, ["station_id"], TIME_ORDER).count_changes(
        timestamps,
        F.col("provided"),
        lambda previous, current: current < previous,
        "steps_so_far",
    )
    age = F.try_subtract("time_epoch", "provided")
    return flagged.groupBy("station_id").agg(
        F.count("*").alias("envelopes"),
        F.count_distinct("provided").alias("provider_times"),
        F.count_if("is_change").alias("backward_steps"),
        F.avg(age).alias("mean_age"),
        F.max(age).alias("max_age"),
        F.count_if("is_late").alias("late_files"),
    )


def find_polling_outages(history: DataFrame, stations: DataFrame) -> DataFrame:
    """Find gaps in each station's history that exceed four of its polling intervals."""
    times = history.select("station_id", "time_epoch").distinct()
    slices = RangeSlices(history, ["station_id"], ["time_epoch"])
    gaps = slices.greatest_before(times, F.col("time_epoch"), "before")
    intervals = stations.filter(F.col("poll_interval") > 0).select(
        "station_id", "poll_interval"
    )
    gaps = join_lookup(
        gaps, intervals, ["station_id"], ["time_epoch"], "left", like=history
    ).withColumns(
        {
            "gap_seconds": F.col("time_epoch") - F.col("before"),
            "poll_interval": F.coalesce(
                "poll_interval", F.lit(DEFAULT_POLL_SECONDS)
            ).cast("bigint"),
        }
    )
    return gaps.filter(
        F.col("gap_seconds") > OUTAGE_INTERVALS * F.col("poll_interval")
    ).select(
        "station_id",
        as_timestamp("before").alias("last_seen"),
        as_timestamp("time_epoch").alias("next_seen"),
        "gap_seconds",
        F.expr("gap_seconds DIV poll_interval - 1").alias("missed_polls"),
    )


def station_freshness(history: DataFrame, stations: DataFrame) -> DataFrame:
    """Classify each station as `live`, `silent` or `never` (no readings), and flag whether it is listed.

    Age is measured from the latest timestamp in the whole history, so the result does not depend on when the
    job runs.
    """
    activity = history.groupBy("station_id").agg(
        F.count_distinct("file_id").alias("files"),
        F.count_distinct(period_start(F.col("time_epoch"), SECONDS_PER_HOUR)).alias(
            "hours_covered"
        ),
        F.max("time_epoch").alias("last_epoch"),
    )
    listed = stations.select("station_id", F.lit(True).alias("listed"))
    max_epoch = history.agg(F.max("time_epoch")).scalar()
    age = F.col("age_seconds")
    return (
        activity.join(listed, "station_id", "full")
        .select(
            "station_id",
            F.col("listed").isNotNull().alias("listed"),
            F.zeroifnull("files").alias("files"),
            F.zeroifnull("hours_covered").alias("hours_covered"),
            as_timestamp("last_epoch").alias("last_seen"),
            (max_epoch - F.col("last_epoch")).alias("age_seconds"),
        )
        .withColumn(
            "state",
            F.when(age.isNull(), "never")
            .when(age > STALE_THRESHOLD_SECONDS, "silent")
            .otherwise("live"),
        )
    )


def _extract_field_types(body: str | None) -> list[tuple[str, str]]:
    """Return the distinct (path, JSON type) pairs in a JSON object, or an empty list for any other body."""
    if not (body or "").lstrip().startswith("{"):
        return []
    try:
        stack, field_types = list(json.loads(body, parse_int=float).items()), set()
    except ValueError:
        return []
    while stack:
        path, value = stack.pop()
        if isinstance(value, dict):
            stack += ((f"{path}.{key}", member) for key, member in value.items())
        elif isinstance(value, list):
            stack += ((f"{path}[]", element) for element in value)
        else:
            field_types.add((path, _JSON_TYPES[type(value)]))
    return list(field_types)
