"""Utilities for processing documents in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Target limit on the text split into words or tokens at a time. A longer document is processed whole.
TARGET_BATCH_BYTES = 4 << 20

TextFunction = Callable[[pa.LargeBinaryArray], Sequence[pa.Array]]


def get_text_bytes(batch: pa.RecordBatch) -> pa.LargeBinaryArray:
    """Return the `text` column as UTF-8 bytes, treating nulls as empty."""
    return batch["text"].cast(pa.large_binary()).fill_null(b"")


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = TARGET_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch at document boundaries into similarly sized slices of up to roughly `target_bytes` of text."""
    for batch in batches:
        if batch.num_rows:
            end_offsets = np.cumsum(
                pc.binary_length(get_text_bytes(batch)).to_numpy() + 1
            )
            byte_bounds = np.linspace(
                0, end_offsets[-1], -(-end_offsets[-1] // target_bytes) + 1
            )
            row_bounds = np.unique(
                np.searchsorted(end_offsets, byte_bounds, side="right")
            )
            yield from (
                batch.slice(start, end - start)
                for start, end in zip(row_bounds, row_bounds[1:])
            )


def alias_columns_by_position(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Alias all columns except `text` by position to avoid name collisions and quoting.

    Pass the returned mapping to `rename_columns` to restore the original names.
    """
    aliases = [
        name if name == "text" else f"column_{position}"
        for position, name in enumerate(docs.columns)
    ]
    return docs.toDF(*aliases), dict(zip(aliases, docs.columns))


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns simultaneously using an old-to-new name mapping."""
    return df.toDF(*(mapping.get(name, name) for name in df.columns))


def map_texts(
    docs: DataFrame, output_ddl: str, transform_factory: Callable[[], TextFunction]
) -> DataFrame:
    """Replace `text` with the columns in `output_ddl`, without a shuffle. All other columns pass through.

    Each task calls `transform_factory` once to build a function that maps a batch of texts to one array per column.
    """
    added_schema = StructType.fromDDL(output_ddl)
    docs, original_names = alias_columns_by_position(
        docs.drop(*(name for name in added_schema.names if name != "text"))
    )
    schema = StructType(docs.drop("text").schema.fields + added_schema.fields)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        transform = transform_factory()
        for batch in split_batches(batches):
            yield pa.record_batch(
                [
                    *batch.drop_columns("text").columns,
                    *transform(get_text_bytes(batch)),
                ],
                schema.names,
            )

    return rename_columns(docs.mapInArrow(process_partition, schema), original_names)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array by splitting flat `values` at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def rebatch(batches: Iterable[pa.RecordBatch], batch_size: int) -> Iterator[pa.Table]:
    """Regroup `batches` into tables of `batch_size` rows, preserving order. The last table may be shorter."""
    buffer = None
    for batch in batches:
        buffer = (
            pa.table(batch)
            if buffer is None
            else pa.concat_tables([buffer, pa.table(batch)])
        )
        while buffer.num_rows >= batch_size:
            yield buffer.slice(0, batch_size)
            buffer = buffer.slice(batch_size)
    if buffer is not None and buffer.num_rows:
        yield buffer


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts one at a time, for rows too large to convert a whole batch at once."""
    for batch in batches:
        for index in range(batch.num_rows):
            yield batch.slice(index, 1).to_pylist()[0]


def serialize(batch: pa.RecordBatch) -> bytes:
    """Serialize a batch as a zstd-compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def deserialize(payload: bytes) -> pa.RecordBatch:
    """Deserialize a batch written by `serialize`."""
    return pa.ipc.open_stream(
        payload, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()
