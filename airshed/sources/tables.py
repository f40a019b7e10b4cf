"""Parquet tables with append and upsert support. Writes never overwrite or delete existing files."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airshed.sources.folders import HadoopPath


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return (
        spark.range(1)
        .select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema))
        .limit(0)
    )


def create_literal_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Sequence[object]]
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it does not start a Python worker."""
    columns = [list(column) for column in zip(*rows)]
    return (
        spark.createDataFrame(pa.table(columns, schema.names), schema)
        if columns
        else create_empty_df(spark, schema)
    )


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the columns in `schema` from a table, or return an empty DataFrame if nothing has been written yet."""
    if HadoopPath(spark, path).is_empty():
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def append_once(df: DataFrame, path: str, load_id: str) -> bool:
    """Append `df` under `load_id` unless that load already exists. Return whether it was written."""
    return HadoopPath(df.sparkSession, path).publish(
        f"load={load_id}", df.write.parquet
    )


def read_load(
    spark: SparkSession, path: str, load_id: str, schema: StructType
) -> DataFrame:
    """Read the rows that `append_once` wrote under `load_id`."""
    return read_parquet(spark, f"{path}/load={load_id}", schema)


def count_loads(spark: SparkSession, path: str) -> int:
    """Count the loads that `append_once` has written with sequential IDs (1, 2, 3, ...)."""
    return HadoopPath(spark, path).count_numbered("load={}".format)


class UpsertTable:
    """A merge-on-read table: upserts append changes, which are merged at read time.

    `merge` reduces any mix of old and new rows to the current ones, for example the latest row per station.
    It must preserve the schema, and merging incrementally must give the same result as merging all at once.

    An upsert therefore writes only its own rows, regardless of table size. To keep reads cheap, every 16th load
    compacts the previous 15 into its own folder, every 256th the previous 255, and so on. Superseded folders
    are never read or listed again. Concurrent writers are not supported.
    """

    FAN_IN = 16

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        merge: Callable[[DataFrame], DataFrame],
    ):
        self._spark = spark
        self._root = HadoopPath(spark, path)
        self._schema = schema
        self._merge = merge

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        load_numbers = self._covering(after=0, through=self._count())
        df = self._scan(load_numbers)
        return self._merged(df) if len(load_numbers) > 1 else df

    def upsert(
        self, df: DataFrame, load_id: str | None = None, merged: bool = False
    ) -> bool:
        """Upsert `df` atomically and return whether it was applied.

        The upsert is idempotent if `load_id` is given. Set `merged` if `merge` would leave `df` unchanged.
        """
        number = self._count() + 1
        # A load ID is committed together with its data. The next upsert indexes it for direct lookup.
        for previous_load_id in (self._folder(number - 1) / "_load").names():
            (self._root / f"_loads/{previous_load_id}").make_folder()
        if load_id is not None and (self._root / f"_loads/{load_id}").exists():
            return False
        loads_to_compact = self._covering(
            after=number - self._span(number), through=number - 1
        )
        df = df.select(*self._schema.names)
        if loads_to_compact:
            df = self._merged(df.unionByName(self._scan(loads_to_compact)))
        elif not merged:
            df = self._merged(df)

        def write_load(path: str) -> None:
            df.write.parquet(path)
            if load_id is not None:
                HadoopPath(self._spark, f"{path}/_load/{load_id}").make_folder()

        return self._root.publish(_format_folder_name(number), write_load)

    def superseded_paths(self) -> Iterator[str]:
        """Return folders superseded by compaction. They may be emptied, but must remain to keep numbering contiguous."""
        load_count = self._count()
        active_loads = self._covering(after=0, through=load_count)
        return (
            self._folder(number).path
            for number in range(1, load_count)
            if number not in active_loads
        )

    def _count(self) -> int:
        return self._root.count_numbered(_format_folder_name)

    def _folder(self, number: int) -> HadoopPath:
        return self._root / _format_folder_name(number)

    def _span(self, number: int) -> int:
        """Return how many loads folder `number` contains, including its own."""
        span = 1
        while number % (span * self.FAN_IN) == 0:
            span *= self.FAN_IN
        return span

    def _covering(self, after: int, through: int) -> list[int]:
        load_numbers = []
        while through > after:
            load_numbers.append(through)
            through -= self._span(through)
        return load_numbers

    def _scan(self, load_numbers: list[int]) -> DataFrame:
        if not load_numbers:
            return create_empty_df(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *(self._folder(number).path for number in load_numbers)
        )

    def _merged(self, df: DataFrame) -> DataFrame:
        return self._merge(df).select(*self._schema.names)


def _format_folder_name(number: int) -> str:
    return f"{number:09d}"
