"""Read and write landing folders, which store envelopes as newline-delimited JSON.

A poller writes one small file per envelope, while this package's jobs write many envelopes per file. Both
layouts are read into `schema.LANDED_FILES_SCHEMA`, so every job accepts either a folder or a table.

A job-written line starts with a header: poll ID, station ID, and poll timestamp or sequence number. It is read as
if it were a separate poller file, with a name derived from that timestamp or sequence number and the poll time as
its modification time. Results are therefore independent of how lines are split across files and of write times.
"""

import uuid
from itertools import batched
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.clock import as_timestamp
from airshed.functions.json_text import strip
from airshed.schema import LANDED_FILES_SCHEMA, LONG, STRING, TIMESTAMP, make_struct
from airshed.sources.folders import (
    HadoopPath,
    create_file_stream_reader,
    list_input_files,
)
from airshed.sources.tables import create_literal_df, create_empty_df, read_parquet
from airshed.sources.workspace import scratch_path

JSON_GLOB = "*.json"

LANDED_POLLS_SCHEMA = make_struct(
    poll_id=LONG, station_id=LONG, timestamp=LONG, sequence_no=LONG
)

_JOB_HEADER_PATTERN = (
    r'^\{"poll_id":-?\d+,"station_id":-?\d+,"(?:timestamp|sequence_no)":-?\d+(?=,)'
)
_JOB_FILE_PATTERN = r"/load=[^/]*/part-[^/]*\.json$"
_POLL_INDEX_DIR = "_polls"

_RAW_TEXT_SCHEMA = make_struct(uri=STRING, modified_at=TIMESTAMP, content=STRING)
_EMPTY_FILES_BATCH_SIZE = 10_000


def read_landing_folder(
    spark: SparkSession,
    folder: str,
    glob: str = JSON_GLOB,
    station_id: int = 0,
    whole_files: bool = False,
) -> DataFrame:
    """Read the files under `folder` that match `glob`, one row per line. The result is empty if none match.

    With `whole_files`, each poller file is read as a single row. This is useful for audits, where a multiline
    or empty file should be reported exactly once. Job-written files still produce one row per line.

    An envelope is identified by its `poll_id` and `station_id` fields. If they are missing, the station ID falls
    back to a `station_id=N` directory in the path, then to the `station_id` argument, and `file_id` is a hash of the
    station ID, content and relative path. Moving `folder` therefore does not change the hash.
    """
    root = HadoopPath(spark, folder)
    if not root.exists():
        return create_empty_df(spark, LANDED_FILES_SCHEMA)
    options = {"pathGlobFilter": glob, "recursiveFileLookup": True}
    raw_df = _with_file_metadata(spark.read.text(folder, **options))
    if whole_files:
        raw_df = raw_df.filter(_is_job_file()).union(
            _extract_whole_file_records(
                spark.read.text(folder, wholetext=True, **options)
            )
        )
    return _as_landed_files(raw_df, root, station_id)


def stream_landing_folder(
    spark: SparkSession, folder: str, glob: str = JSON_GLOB, station_id: int = 0
) -> DataFrame:
    """Streaming version of `read_landing_folder`. The stream can start before any files have arrived."""
    root = HadoopPath(spark, folder)
    root.make_folder()
    raw_df = create_file_stream_reader(spark).text(
        folder, pathGlobFilter=glob, recursiveFileLookup=True
    )
    return _as_landed_files(_with_file_metadata(raw_df), root, station_id)


def capture_file_changes(
    spark: SparkSession, folder: str, table_path: str, station_id: int = 0
) -> None:
    """Append each file in `folder` that is new or has changed content to `table_path`, exactly once.

    Changes are detected by comparing file listings. Files older than the earliest changed file are not opened.
    """
    root = HadoopPath(spark, folder)
    listing_path = f"{table_path}_listed"
    for location in (root, HadoopPath(spark, table_path)):
        location.make_folder()
    listing = spark.read.load(folder, "binaryFile", recursiveFileLookup=True).drop(
        "content"
    )
    changed_files = listing.join(
        read_parquet(spark, listing_path, listing.schema).hint("merge"),
        listing.columns,
        "anti",
    )
    since_micros = changed_files.agg(F.unix_micros(F.min("modificationTime"))).first()[
        0
    ]
    if since_micros is not None:
        raw_df = _with_file_metadata(spark.read.text(folder, recursiveFileLookup=True))
        files = _as_landed_files(
            raw_df.filter(f"modified_at >= timestamp_micros({since_micros})"),
            root,
            station_id,
        )
        existing_ids = read_parquet(spark, table_path, LANDED_FILES_SCHEMA).select(
            "file_id"
        )
        files.join(existing_ids.hint("merge"), "file_id", "anti").write.mode(
            "append"
        ).parquet(table_path)
        changed_files.write.mode("append").parquet(listing_path)


def write_landing_folder(
    envelopes: DataFrame, folder: str, load_id: str | None = None
) -> bool:
    """Append the `envelope` column to a landing folder and return whether the load was written.

    Existing files are preserved. New files are published atomically with the index used by `read_landed_polls`.
    The write is idempotent if `load_id` is given. Envelopes are written as text because the JSON writer would
    reformat numbers, turning a wrongly typed 2.0 into a valid 2.
    """
    spark = envelopes.sparkSession

    def write_load(path: str) -> None:
        envelopes.select("envelope").write.text(path)
        polls = spark.read.text(path).select(
            F.inline(
                F.array(F.from_json(_extract_job_header("value"), LANDED_POLLS_SCHEMA))
            )
        )
        polls.write.parquet(f"{path}/{_POLL_INDEX_DIR}")
        staging_dir = HadoopPath(spark, path)
        for name in staging_dir.names():
            (staging_dir / name).rename(
                staging_dir / f"{name.removesuffix('.txt')}.json"
            )

    return HadoopPath(spark, folder).publish(
        f"load={load_id or uuid.uuid4().hex}", write_load
    )


def read_landed_polls(spark: SparkSession, folder: str) -> DataFrame:
    """Read the polls that jobs have written to `folder`, using a narrow index to avoid scanning the envelopes."""
    root = HadoopPath(spark, folder)
    pattern = f"load=*/{_POLL_INDEX_DIR}/*.parquet"
    if not root.has_match(pattern):
        return create_empty_df(spark, LANDED_POLLS_SCHEMA)
    return spark.read.schema(LANDED_POLLS_SCHEMA).parquet(f"{root.path}/{pattern}")


def _with_file_metadata(raw_df: DataFrame) -> DataFrame:
    return raw_df.selectExpr(
        "_metadata.file_path AS uri",
        "_metadata.file_modification_time AS modified_at",
        "value AS content",
    )


def _is_job_file() -> Column:
    """Match job-written files. Spark pushes this filter down to the file listing, so pruned files are never opened."""
    return F.col("uri").rlike(_JOB_FILE_PATTERN)


def _extract_job_header(text_col: str) -> Column:
    """Extract the first three fields of a job-written line as a JSON object, or null for any other text."""
    return F.concat(F.regexp_substr(text_col, F.lit(_JOB_HEADER_PATTERN)), F.lit("}"))


def _extract_whole_file_records(whole_text_df: DataFrame) -> DataFrame:
    """Return one row per poller file and one row per line of any renamed job file."""
    lines = F.when(
        F.col("content").rlike(_JOB_HEADER_PATTERN), F.split(strip("content"), "\r?\n")
    ).otherwise(F.array("content"))
    files = _with_file_metadata(whole_text_df).filter(~_is_job_file())
    return files.withColumn("content", F.explode(lines)).union(
        _find_empty_files(whole_text_df, files)
    )


def _find_empty_files(scan_df: DataFrame, files: DataFrame) -> DataFrame:
    """Find zero-byte files, which appear in the scan's input files but produce no rows."""
    spark = scan_df.sparkSession
    input_files = (
        list_input_files(scan_df)
        .toDF("uri")
        .filter(~_is_job_file())
        .withColumn("path", _path())
    )
    empty_files = input_files.join(
        files.select(_path().alias("path")).hint("merge"), "path", "anti"
    ).select("uri")
    path = scratch_path(spark, "empty_files")
    for uri_batch in batched(empty_files.toLocalIterator(), _EMPTY_FILES_BATCH_SIZE):
        rows = (
            (uri, HadoopPath(spark, unquote(uri)).modified_at(), "")
            for (uri,) in uri_batch
        )
        create_literal_df(spark, _RAW_TEXT_SCHEMA, rows).write.mode("append").parquet(
            path
        )
    return read_parquet(spark, path, _RAW_TEXT_SCHEMA)


def _path() -> Column:
    """Return the URL-decoded path of `uri` without the scheme and host, which Spark formats inconsistently."""
    return F.expr(
        "url_decode(replace(regexp_replace(uri, '^[^:/]+:(//[^/]*)?', ''), '+', '%2B'))"
    )


def _as_landed_files(
    raw_df: DataFrame, root: HadoopPath, default_station_id: int
) -> DataFrame:
    raw_df = raw_df.withColumns(
        {"path": _path(), "head": _extract_job_header("content")}
    )
    id_json = F.coalesce(
        "head", F.when(F.col("content").contains('_id"'), F.col("content"))
    )
    path_station_id = F.regexp_extract("path", r"/station_id=(-?\d+)/", 1).try_cast(
        "bigint"
    )
    station_id = F.coalesce("station_id", path_station_id, F.lit(default_station_id))
    relative_path = F.substr("path", F.lit(len(root.absolute_path()) + 1))
    is_job_record = F.col("head").isNotNull() & F.col("path").endswith(".json")
    poll_file_name = F.concat(
        F.lit("poll_"),
        F.lpad(F.coalesce("timestamp", "sequence_no"), 10, "0"),
        F.lit(".json"),
    )
    return raw_df.select(
        "*", F.inline(F.array(F.from_json(id_json, LANDED_POLLS_SCHEMA)))
    ).select(
        F.coalesce(
            "poll_id", F.xxhash64(station_id, relative_path, strip("content"))
        ).alias("file_id"),
        station_id.alias("station_id"),
        F.coalesce(
            F.when(is_job_record, poll_file_name), F.substring_index("path", "/", -1)
        ).alias("file_name"),
        F.coalesce(
            F.when(is_job_record, as_timestamp("timestamp")), "modified_at"
        ).alias("modified_at"),
        "content",
    )
