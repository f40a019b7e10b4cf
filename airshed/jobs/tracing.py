"""Poll lineage from the request logs to history, quarantine and alerts, showing where polls are dropped."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from airshed.jobs.ingest import land, append_new_rows, read_history
from airshed.jobs.quality import QUARANTINED_FILES, quarantine_files
from airshed.operators.envelopes import (
    envelope_rejection_reason,
    has_json_extension,
    extract_observations,
    parse_envelopes,
)
from airshed.operators.joins import anti_join
from airshed.operators.responses import union_endpoint_logs
from airshed.operators.series import newest_files
from airshed.schema import ENVELOPE_SCHEMA, LANDED_FILES_SCHEMA, extend_struct
from airshed.sources.landing import read_landing_folder
from airshed.sources.tables import read_parquet
from airshed.sources.workspace import materialize, scratch_path
from airshed.streaming.alerts import compute_alerts

_PARSED_FILES = extend_struct(
    LANDED_FILES_SCHEMA, envelope=ENVELOPE_SCHEMA, is_usable=BooleanType()
)


def trace_poll_lineage(
    weather_log: DataFrame, air_log: DataFrame, base_path: str
) -> DataFrame:
    """Update `landing`, `history` and `quarantine` under `base_path`, and return one lineage row per poll.

    `fate` is `unpaired`, `bad_body`, `quarantined` or `collected`. Each row also has a `history_rows` count, an
    `is_newest` flag for the station's latest landed poll, and the alert `event`. Reruns append no duplicate rows.
    """
    spark = weather_log.sparkSession
    landing_path, history_path, quarantine_path = (
        f"{base_path}/{name}" for name in ("landing", "history", "quarantine")
    )
    land(weather_log, air_log, landing_path)
    files, landed_count = _materialize_parsed_files(
        read_landing_folder(spark, landing_path)
    )
    usable_files = files.filter("is_usable")
    append_new_rows(extract_observations(usable_files), history_path)
    rejected_files = quarantine_files(
        files.filter("NOT is_usable"), scratch_path(spark, "unusable")
    )
    anti_join(
        rejected_files,
        read_parquet(spark, quarantine_path, QUARANTINED_FILES),
        ["file_id"],
    ).write.parquet(quarantine_path, "append")
    file_counts = _reconcile(
        read_history(spark, history_path),
        read_parquet(spark, quarantine_path, QUARANTINED_FILES),
        landed_count,
    )

    poll_metadata = F.max_by(
        F.struct("station_id", "poll_epoch"), F.col("endpoint") == "weather"
    )
    polls = union_endpoint_logs(weather_log, air_log).groupBy("poll_id")
    polls = polls.agg(
        poll_metadata.alias("logged"),
        (F.min("endpoint") == F.max("endpoint")).alias("is_unpaired"),
    )
    latest_files = newest_files(files.drop("content", "envelope")).select(
        "file_id", F.lit(True).alias("is_newest")
    )
    for stage_result in (
        file_counts,
        latest_files,
        compute_alerts(usable_files).select("file_id", "event"),
    ):
        polls = polls.join(
            stage_result.withColumnRenamed("file_id", "poll_id").hint("merge"),
            "poll_id",
            "left",
        )
    return polls.selectExpr(
        "poll_id",
        "logged.station_id",
        "logged.poll_epoch AS time_epoch",
        """CASE WHEN is_unpaired THEN 'unpaired' WHEN rejections > 0 THEN 'quarantined'
                WHEN rows > 0 THEN 'collected' ELSE 'bad_body' END AS fate""",
        "zeroifnull(rows) AS history_rows",
        "is_newest IS NOT NULL AS is_newest",
        "event",
    )


def _materialize_parsed_files(files: DataFrame) -> tuple[DataFrame, int]:
    """Parse and materialize the files once for all downstream steps. Return them with `envelope`, and their count.

    `is_usable` marks files that yield a complete row. The rest go to a separate partition, and only they
    retain their raw `content`.
    """
    spark = files.sparkSession
    parsed = parse_envelopes(files).withColumn(
        "is_usable", has_json_extension() & envelope_rejection_reason().isNull()
    )
    parsed = parsed.withColumn("content", F.when(~F.col("is_usable"), F.col("content")))
    path = scratch_path(spark, "parsed")
    metrics = Observation()
    parsed.observe(metrics, F.count("*").alias("files")).write.partitionBy(
        "is_usable"
    ).parquet(path)
    return read_parquet(spark, path, _PARSED_FILES), metrics.get.get("files", 0)


def _reconcile(
    history: DataFrame, quarantine: DataFrame, landed_count: int
) -> DataFrame:
    """Count the history `rows` and quarantine `rejections` for each `file_id`.

    Raises `RuntimeError` unless the collected and quarantined file counts add up to `landed_count`.
    """
    combined = history.selectExpr(
        "file_id", "1 AS rows", "0 AS rejections"
    ).unionByName(quarantine.selectExpr("file_id", "0 AS rows", "1 AS rejections"))
    file_counts = combined.groupBy("file_id").agg(
        *(F.sum(name).alias(name) for name in ("rows", "rejections"))
    )
    metrics = Observation()
    totals = F.expr("count_if(rows > 0) AS collected"), F.expr(
        "zeroifnull(sum(rejections)) AS quarantined"
    )
    materialized_counts = materialize(file_counts.observe(metrics, *totals))
    collected_count, quarantined_count = (
        metrics.get.get(name, 0) for name in ("collected", "quarantined")
    )
    if collected_count + quarantined_count != landed_count:
        raise RuntimeError(
            f"{collected_count} collected and {quarantined_count} quarantined polls do not add up to {landed_count}"
        )
    return materialized_counts
