"""Streaming jobs that score incoming files."""

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airshed.functions.clock import MICROSECONDS_PER_SECOND, as_timestamp
from airshed.functions.validity import all_present, has_finite_features
from airshed.jobs.ingest import read_history
from airshed.models.forest import MAIN_FOREST, ForestSettings
from airshed.models.scoring import Model, score_points
from airshed.models.store import load_model, get_latest_version, save_model
from airshed.models.training import fit_forest
from airshed.operators.envelopes import (
    filter_json_files,
    extract_points,
    extract_nullable_points,
)
from airshed.operators.series import (
    LANDING_ORDER,
    distinct_rows,
    latest,
    newest_files,
    join_file_content,
)
from airshed.schema import (
    DOUBLE,
    LONG,
    POINTS_SCHEMA,
    READING,
    STRING,
    TIMESTAMP,
    make_struct,
    extend_struct,
)
from airshed.sources.folders import create_file_stream_reader
from airshed.sources.tables import UpsertTable, append_once, read_parquet
from airshed.streaming.ingest import collect
from airshed.streaming.runner import (
    REFRESH_SECONDS,
    append_to_table,
    cached,
    for_each_batch,
)

SCORED_HISTORY_SCHEMA = extend_struct(
    POINTS_SCHEMA,
    pred_aqi=DOUBLE,
    forecast_10min=DOUBLE,
    time=TIMESTAMP,
    model_name=STRING,
)
REFRESH_HISTORY_SCHEMA = extend_struct(SCORED_HISTORY_SCHEMA, refreshed_at=TIMESTAMP)

RETRAIN_SECONDS = 3600

_SEEN_FILES_SCHEMA = make_struct(
    file_id=LONG, station_id=LONG, file_name=STRING, modified_at=TIMESTAMP
)


def read_scored_history(spark: SparkSession, path: str) -> DataFrame:
    """Read all scored points, each with the name of the model that scored it."""
    return read_parquet(spark, path, SCORED_HISTORY_SCHEMA)


def score_arrivals(
    files: DataFrame,
    model: Model | None,
    model_name: str,
    history_path: str,
    drain: bool = False,
) -> StreamingQuery:
    """Score each incoming file's point exactly once and append it to the history table.

    To deploy another model, restart the job with that model and the same history path. Previously scored
    rows are preserved, and files that arrived during the downtime are still processed.
    """
    return append_to_table(
        history_rows(extract_points(files), model, model_name), history_path, drain
    )


def serve_saved_model(
    files: DataFrame, model_path: str, history_path: str, drain: bool = False
) -> StreamingQuery:
    """Score files like `score_arrivals`, using the latest model version at `model_path` for each micro-batch.

    Points with an infinite feature get null predictions because such rows are excluded from training.
    """
    spark = files.sparkSession
    load_version = lru_cache(maxsize=1)(
        lambda version: load_model(spark, model_path, version)
    )

    def process_batch(points: DataFrame, load_id: str) -> bool:
        version = get_latest_version(spark, model_path)
        scored = history_rows(
            points, load_version(version), version and f"version-{version}"
        )
        score_columns = {
            name: F.when(has_finite_features(), F.col(name))
            for name in ("pred_aqi", "forecast_10min")
        }
        return append_once(scored.withColumns(score_columns), history_path, load_id)

    return for_each_batch(extract_points(files), history_path, drain, process_batch)


def score_latest_only(
    files: DataFrame,
    model: Model | None,
    model_name: str,
    history_path: str,
    drain: bool = False,
) -> StreamingQuery:
    """On each refresh, score only the latest file per station, provided it is newer than the last one seen.

    This is the low-latency mode: older files in a backlog are skipped without being parsed.
    """
    seen_files_table = UpsertTable(
        files.sparkSession, f"{history_path}/_seen", _SEEN_FILES_SCHEMA, newest_files
    )
    arrival_order = F.struct(*LANDING_ORDER)

    def process_batch(batch: DataFrame, load_id: str) -> bool:
        last_seen = seen_files_table.read().select(
            "station_id", arrival_order.alias("seen")
        )
        candidates = newest_files(batch.select(*_SEEN_FILES_SCHEMA.names)).join(
            last_seen, "station_id", "left"
        )
        with cached(
            candidates.filter(F.isnull("seen") | (arrival_order > F.col("seen")))
        ) as new_files:
            points = extract_points(join_file_content(new_files, batch))
            append_once(
                history_rows(points, model, model_name, "refreshed_at"),
                history_path,
                load_id,
            )
            return seen_files_table.upsert(new_files, load_id, merged=True)

    timestamped_files = filter_json_files(files).withColumn(
        "refreshed_at", F.current_timestamp()
    )
    return for_each_batch(timestamped_files, history_path, drain, process_batch)


def replay_latest_only(
    files: DataFrame,
    model: Model | None,
    model_name: str,
    path: str,
    drain: bool = False,
) -> StreamingQuery:
    """Backfill from stored files the history that `score_latest_only` would have produced if run continuously.

    Refresh times are derived from file arrival times. The latest file per station and refresh is upserted, so the
    result does not depend on processing order or batch boundaries.
    """
    table = _get_refresh_table(files.sparkSession, path)
    next_refresh = (
        F.ceil(
            F.unix_micros("modified_at") / (REFRESH_SECONDS * MICROSECONDS_PER_SECOND)
        )
        * REFRESH_SECONDS
    )
    points = extract_nullable_points(files).withColumn(
        "refreshed_at", as_timestamp(next_refresh)
    )
    scored = history_rows(
        points, model, model_name, "refreshed_at", "file_name", "modified_at"
    )
    return for_each_batch(scored, path, drain, table.upsert)


def read_replayed_history(spark: SparkSession, path: str) -> DataFrame:
    """Read the history backfilled by `replay_latest_only`, excluding refreshes whose latest file was invalid."""
    return (
        _get_refresh_table(spark, path)
        .read()
        .filter(F.expr(all_present(READING)))
        .select(*REFRESH_HISTORY_SCHEMA.names)
    )


def retrain_and_serve(
    files: DataFrame,
    initial_history: DataFrame,
    base_dir: str,
    drain: bool = False,
    retrain_seconds: int = RETRAIN_SECONDS,
    settings: ForestSettings = MAIN_FOREST,
) -> list[StreamingQuery]:
    """Run ingestion, training and scoring concurrently, writing `history`, `model` and `scored` under `base_dir`.

    Training triggers every `retrain_seconds` if new rows were ingested, and uses the deduplicated union of the
    initial and ingested histories. Scoring never blocks on training and picks up each model once it is saved. If
    no model exists, one is trained before the queries start. With `drain`, for scheduled runs, the backlog is
    ingested and scored, then training triggers once so that the next run starts with a model trained on all of it.
    """
    spark = files.sparkSession
    history_path = f"{base_dir}/history"
    model_path = f"{base_dir}/model"

    def retrain(*_: object) -> bool:
        history = initial_history.unionByName(read_history(spark, history_path))
        model = fit_forest(
            distinct_rows(history.filter(has_finite_features())), settings
        )
        if model is not None:
            save_model(spark, model, model_path)
        return True

    if get_latest_version(spark, model_path) is None:
        retrain()
    queries = [
        collect(files, history_path, drain),
        serve_saved_model(files, model_path, f"{base_dir}/scored", drain),
    ]
    if drain:
        for query in queries:
            query.awaitTermination()
    history_stream = (
        create_file_stream_reader(spark, at_once=True)
        .schema("file_id BIGINT, obs_date DATE")
        .parquet(history_path)
    )
    return [
        *queries,
        for_each_batch(history_stream, model_path, drain, retrain, retrain_seconds),
    ]


def _get_refresh_table(spark: SparkSession, path: str) -> UpsertTable:
    schema = extend_struct(
        REFRESH_HISTORY_SCHEMA, file_name=STRING, modified_at=TIMESTAMP
    )
    return UpsertTable(
        spark,
        path,
        schema,
        lambda df: latest(df, ["station_id", "refreshed_at"], LANDING_ORDER),
    )


def history_rows(
    points: DataFrame, model: Model | None, model_name: str | None, *extra_columns: str
) -> DataFrame:
    """Score `points` and select the scored history columns, followed by `extra_columns`."""
    scored = score_points(points, model).withColumn(
        "model_name", F.lit(model_name).cast("string")
    )
    return scored.select(*SCORED_HISTORY_SCHEMA.names, *extra_columns)
