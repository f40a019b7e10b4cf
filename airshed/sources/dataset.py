"""Readers for a station network's input tables, stored in one directory as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from airshed import schema
from airshed.sources.folders import HadoopPath, create_file_stream_reader

TABLE_SCHEMAS = {
    "stations": schema.STATIONS_SCHEMA,
    "weather_responses": schema.RESPONSES_SCHEMA,
    "air_responses": schema.RESPONSES_SCHEMA,
    "landed_files": schema.LANDED_FILES_SCHEMA,
    "legacy_writes": schema.LEGACY_WRITES_SCHEMA,
    "observations": schema.OBSERVATIONS_SCHEMA,
    "forest_nodes": schema.FOREST_NODES_SCHEMA,
}

# Spark's minimum split size is 4 MiB, but parsing far less compressed JSON is enough to keep a core busy.
_MIN_SPLIT_BYTES = 4 << 20
_JSON_BYTES_PER_TASK = 256 << 10


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from a single file or a directory of files."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream of its existing and new files."""
    # The file stream source rejects a single file path, but accepts a glob that matches only that file.
    pattern = f"{data_dir}/{name}[.]parquet"
    return create_file_stream_reader(spark).schema(TABLE_SCHEMAS[name]).parquet(pattern)


def landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pollers' landed files, one row per file, partitioned for parsing."""
    return _repartition_for_parsing(
        read_table(spark, data_dir, "landed_files"), data_dir
    )


def stream_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `landed_files` as a stream. Rows arrive in storage order, which is arbitrary."""
    return _repartition_for_parsing(
        stream_table(spark, data_dir, "landed_files"), data_dir
    )


def read_request_logs(
    spark: SparkSession, data_dir: str, streaming: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Read the logged responses from the weather and air endpoints."""
    read_fn = stream_table if streaming else read_table
    return read_fn(spark, data_dir, "weather_responses"), read_fn(
        spark, data_dir, "air_responses"
    )


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the collector's append-only observations table."""
    return read_table(spark, data_dir, "observations")


def stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the station dimension table. Other tables may reference stations missing from it."""
    return read_table(spark, data_dir, "stations")


def legacy_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log of all file writes by the legacy poller."""
    return read_table(spark, data_dir, "legacy_writes")


def forest_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the deployed models, one row per tree node."""
    return read_table(spark, data_dir, "forest_nodes")


def _repartition_for_parsing(files_df: DataFrame, data_dir: str) -> DataFrame:
    """Repartition a table that has too few input splits to use every core. Large tables are not shuffled."""
    spark = files_df.sparkSession
    size_bytes = HadoopPath(spark, table_path(data_dir, "landed_files")).size()
    num_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // _JSON_BYTES_PER_TASK
    )
    num_splits = size_bytes // _MIN_SPLIT_BYTES + 1
    return (
        files_df.repartition(num_partitions, "file_id")
        if num_partitions > 2 * num_splits
        else files_df
    )
