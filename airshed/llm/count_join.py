"""Sharded join of every word position in a corpus with corpus-wide counts.

One row per position would be many times larger than the text, and frequent words would cause skew. Documents are
instead stored in *chunks* of a few megabytes. Each chunk pre-aggregates its counts by key and sends one compressed
request row per key *shard*. Each shard sums the counts it receives and responds in request order, so responses can
omit the keys. The number of shards grows with the corpus, which bounds task size.

With very many shards, those rows would be nearly empty, so keys are routed through levels of *relays* (intermediate
aggregators). A relay sums the counts from a subset of senders for one range of shards, queries the next level as a
chunk would, and forwards the responses back. This keeps rows dense at any scale, and even the hottest key reaches a
task only a few hundred times.

`LookupChain` performs the same join against precomputed counts, which are sharded and sorted once and then
binary-searched.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airshed.functions.mixing import mix_bits
from airshed.llm.batches import (
    TARGET_BATCH_BYTES,
    deserialize,
    lengths_to_offsets,
    iter_rows,
    split_batches,
    serialize,
)
from airshed.llm.hashing import group_values
from airshed.llm.storing import (
    store,
    materialize_with_row_ids,
    materialize_with_cleanup,
)

_MESSAGE_SCHEMA = "chunk bigint, topic string, shard bigint, numbers binary"
_NO_CHUNK = -1
_BYTES_PER_POSITION = 6


class SizingConfig(NamedTuple):
    """Task size and shuffle fan-out settings. These affect performance, not results."""

    chunk_bytes: int = TARGET_BATCH_BYTES
    shard_keys: int = 2_000_000
    fan_out: int = 512
    waves: int = 8
    least_wave_positions: int = 4_000_000


class KeyCounts(NamedTuple):
    """Ascending unsigned `keys`, with one array of `counts` per summed quantity.

    `routes` are well-mixed hashes used as partition keys. Entries are summed by shard and key, so routes independent
    of the keys increase the effective key width at no cost. Without routes, the shard encodes a key's low-order
    digits and only the rest are sent. Hashed keys may be truncated to their leading `key_bits` within a shard.
    """

    keys: np.ndarray
    routes: np.ndarray | None
    counts: Sequence[np.ndarray]
    key_bits: int = 64


# Totals for the keys a chunk requested: one array per quantity, with zeros for missing keys.
LookupResult = Sequence[np.ndarray]


class Lookup(NamedTuple):
    """A lookup `table`: `tally` extracts `quantities` count arrays per row; `ask` returns a chunk's sorted key hashes."""

    table: DataFrame
    tally: Callable[[dict], KeyCounts]
    quantities: int
    ask: Callable[[pa.RecordBatch, Sequence[LookupResult]], np.ndarray]


class _ShuffleLevel(NamedTuple):
    """One shuffle level. Each sender writes to `fan` shards, and each non-final shard is split across `relays` tasks.

    If `span` is set, keys are range-partitioned with `span` keys per final shard, so sorted keys are in shard order.
    """

    fan: int
    relays: int
    span: int | None

    @staticmethod
    def first(n_keys: int, sizing: SizingConfig, by_range: bool) -> _ShuffleLevel:
        """Return the first shuffle level, which chunks write to."""
        n_shards = n_keys // sizing.shard_keys + 1
        depth = max(1, math.ceil(math.log(n_shards, sizing.fan_out)))
        fan_out = math.ceil(n_shards ** (1 / depth))
        return _ShuffleLevel(
            fan_out,
            fan_out ** (depth - 1),
            2**64 // fan_out**depth if by_range else None,
        )

    def below(self) -> _ShuffleLevel:
        """Return the next shuffle level, which this level's relays write to."""
        return self._replace(relays=self.relays // self.fan)


CountsByTopic = dict[str, KeyCounts]
# Maps a topic and the counts a chunk sent for it to corpus-wide totals: one row per quantity, one column per key.
TotalsFunction = Callable[[str, KeyCounts], np.ndarray]
# Converts a batch of documents, returning the batch to store and its number of positions.
BatchConverter = Callable[[pa.RecordBatch], tuple[pa.RecordBatch, int]]


class ChunkedDocuments:
    """Documents materialized in chunks that are stable across task retries.

    `by_range` enables cheaper range partitioning for keys that are full 64-bit hashes and have no routes.
    """

    def __init__(
        self,
        docs_df: DataFrame,
        convert_fn: BatchConverter,
        sizing: SizingConfig,
        by_range: bool = False,
    ):
        self._chunks = _materialize_chunks(docs_df, convert_fn, sizing)
        n_positions = self._chunks.agg(F.zeroifnull(F.sum("positions"))).first()[0]
        self._level = _ShuffleLevel.first(n_positions, sizing, by_range)
        self._answers: list[DataFrame] = []

    def add_up(
        self,
        count_fn: Callable[[pa.RecordBatch, TotalsFunction], CountsByTopic],
        elect: bool = False,
    ) -> None:
        """Aggregate counts across all chunks and store the totals for later steps to look up.

        With `elect`, only one of the chunks containing a key receives the total of its last quantity. The others
        receive zero, so a later step can count each distinct key once.
        """
        level = self._level

        def aggregate_shards(messages_df: DataFrame) -> DataFrame:
            return messages_df.groupBy("topic", "shard").applyInArrow(
                lambda group: _ReceivedMessages(group).answers(elect), _MESSAGE_SCHEMA
            )

        requests_df = self._apply(
            lambda chunk_id, batch, get_totals: _build_messages(
                chunk_id, count_fn(batch, get_totals), level
            ),
            _MESSAGE_SCHEMA,
        )
        self._answers.append(
            store(_resolve_messages(requests_df, level, aggregate_shards, elect))
        )

    def map(
        self,
        map_fn: Callable[[pa.RecordBatch, TotalsFunction], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Apply `map_fn` to each chunk, with access to the totals aggregated so far."""
        return self._apply(
            lambda _, batch, get_totals: map_fn(batch, get_totals), schema
        )

    def _apply(
        self,
        map_fn: Callable[[int, pa.RecordBatch, TotalsFunction], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        level = self._level

        def process_chunk(
            chunk_id: int, batch: pa.RecordBatch, responses: list[dict]
        ) -> pa.Table:
            def get_totals(topic: str, key_counts: KeyCounts) -> np.ndarray:
                return _restore_key_order(
                    [row for row in responses if row["topic"] == topic],
                    key_counts,
                    level,
                )

            return map_fn(chunk_id, batch, get_totals)

        return _map_chunks(self._chunks, self._answers, process_chunk, schema)


class LookupChain:
    """Runs `lookups` in sequence on each document chunk. Each lookup can use the results of earlier ones.

    The lookup tables (`n_keys` keys in total) are read and sorted once at construction and are not needed afterwards.
    """

    def __init__(
        self,
        docs_df: DataFrame,
        convert_fn: BatchConverter,
        lookups: Sequence[Lookup],
        n_keys: int,
        sizing: SizingConfig,
    ):
        self._convert = convert_fn
        self._lookups = lookups
        self._sizing = sizing
        text_bytes = docs_df.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]
        n_positions = text_bytes // _BYTES_PER_POSITION
        n_waves = max(1, min(sizing.waves, n_positions // sizing.least_wave_positions))
        # Each wave (a hash bucket of documents) keeps only part of a partition, so coalesce several to fill a chunk.
        parallelism = docs_df.sparkSession.sparkContext.defaultParallelism
        n_partitions = max(
            parallelism, math.ceil(text_bytes / n_waves / sizing.chunk_bytes)
        )
        wave_col = F.pmod(F.hash("text"), F.lit(n_waves))
        self._waves = [
            docs_df.filter(wave_col == wave_id).coalesce(n_partitions)
            for wave_id in range(n_waves)
        ]
        self._level = _ShuffleLevel.first(
            n_positions // n_waves + n_keys, sizing, by_range=True
        )
        self._shards = [
            store(_build_sorted_shards(lookup.table, lookup.tally, self._level))
            for lookup in lookups
        ]

    def map(
        self,
        map_fn: Callable[[pa.RecordBatch, Sequence[LookupResult]], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Apply `map_fn` to each chunk and its lookup results.

        The documents are rescanned for each wave. Only one wave's chunks, requests and responses are on disk at a time.
        """
        level = self._level
        quantities = [lookup.quantities for lookup in self._lookups]

        def build_requests(
            topic: str,
            keys_fn: Callable,
            chunk_id: int,
            batch: pa.RecordBatch,
            responses: list[dict],
        ) -> pa.Table:
            return _build_messages(
                chunk_id,
                {
                    topic: KeyCounts(
                        keys_fn(batch, _answers(responses, quantities)), None, []
                    )
                },
                level,
            )

        def process_chunk(
            _: int, batch: pa.RecordBatch, responses: list[dict]
        ) -> pa.Table:
            return map_fn(batch, _answers(responses, quantities))

        def process_wave(wave_df: DataFrame) -> DataFrame:
            chunks_df = _materialize_chunks(wave_df, self._convert, self._sizing)
            response_dfs = []
            for index, (lookup, shards_df) in enumerate(
                zip(self._lookups, self._shards)
            ):
                requests_df = _map_chunks(
                    chunks_df,
                    response_dfs,
                    functools.partial(build_requests, str(index), lookup.ask),
                    _MESSAGE_SCHEMA,
                )
                response_dfs.append(
                    store(
                        _resolve_messages(
                            requests_df,
                            level,
                            functools.partial(
                                _search_shards, shards_df, lookup.quantities
                            ),
                        )
                    )
                )
            return _map_chunks(chunks_df, response_dfs, process_chunk, schema)

        result_dfs = [
            materialize_with_cleanup(
                wave_df.sparkSession, functools.partial(process_wave, wave_df)
            )
            for wave_df in self._waves
        ]
        return functools.reduce(DataFrame.unionByName, result_dfs)


def _materialize_chunks(
    docs_df: DataFrame, convert_fn: BatchConverter, sizing: SizingConfig
) -> DataFrame:
    def serialize_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, n_positions in map(
            convert_fn, split_batches(batches, sizing.chunk_bytes)
        ):
            yield pa.record_batch(
                {"positions": [n_positions], "batch": [serialize(batch)]}
            )

    return materialize_with_row_ids(
        docs_df.mapInArrow(serialize_chunks, "positions bigint, batch binary"), "chunk"
    )


def _map_chunks(
    chunks_df: DataFrame,
    response_dfs: Sequence[DataFrame],
    map_fn: Callable[[int, pa.RecordBatch, list[dict]], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Apply `map_fn` to each chunk's ID, batch and responses (sorted by shard)."""

    def map_without_responses(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_rows(batches):
            yield from map_fn(
                chunk["chunk"], deserialize(chunk["batch"]), []
            ).to_batches()

    def map_with_responses(chunk_table: pa.Table, responses: pa.Table) -> pa.Table:
        (chunk,) = chunk_table.to_pylist()
        return map_fn(
            chunk["chunk"],
            deserialize(chunk["batch"]),
            responses.sort_by("shard").to_pylist(),
        )

    if not response_dfs:
        return chunks_df.mapInArrow(map_without_responses, schema)
    cogrouped = chunks_df.groupBy("chunk").cogroup(
        functools.reduce(DataFrame.unionByName, response_dfs).groupBy("chunk")
    )
    return cogrouped.applyInArrow(map_with_responses, schema)


def _resolve_messages(
    requests_df: DataFrame,
    level: _ShuffleLevel,
    shard_fn: Callable[[DataFrame], DataFrame],
    elect: bool = False,
) -> DataFrame:
    """Return one response per request, with the same chunk, topic and shard. `shard_fn` handles the final shards."""
    if level.relays == 1:
        return shard_fn(requests_df)
    next_level = level.below()

    def forward_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
        received = _ReceivedMessages(requests)
        return received.answers(
            elect,
            _restore_key_order(
                responses.sort_by("shard").to_pylist(), received.sums, next_level
            ),
        )

    relayed_df = store(_with_relay(requests_df, level))
    responses_df = store(
        _resolve_messages(
            _aggregate_relays(relayed_df, next_level), next_level, shard_fn, elect
        )
    )
    by_relay = responses_df.withColumn(
        "above", F.expr(f"shard DIV {next_level.fan}")
    ).groupBy("topic", "above", "chunk")
    return (
        relayed_df.groupBy("topic", "shard", "relay")
        .cogroup(by_relay)
        .applyInArrow(forward_responses, _MESSAGE_SCHEMA)
    )


def _with_relay(messages_df: DataFrame, level: _ShuffleLevel) -> DataFrame:
    return messages_df.withColumn(
        "relay", F.pmod(F.xxhash64("chunk", "numbers"), F.lit(level.relays))
    )


def _aggregate_relays(relayed_df: DataFrame, next_level: _ShuffleLevel) -> DataFrame:
    """Aggregate counts per relay and return the partial sums as messages to `next_level`."""

    def aggregate_relay(messages: pa.Table) -> pa.Table:
        topic, shard, relay = (
            messages[name][0].as_py() for name in ("topic", "shard", "relay")
        )
        return _build_messages(
            relay,
            {topic: _ReceivedMessages(messages).sums},
            next_level,
            first_shard=shard * next_level.fan,
        )

    return relayed_df.groupBy("topic", "shard", "relay").applyInArrow(
        aggregate_relay, _MESSAGE_SCHEMA
    )


def _build_sorted_shards(
    lookup_df: DataFrame,
    count_fn: Callable[[dict], KeyCounts],
    first_level: _ShuffleLevel,
) -> DataFrame:
    """Build one row per non-empty final shard, containing its sorted keys and their totals."""

    def partition_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            yield from _build_messages(
                _NO_CHUNK, {"known": count_fn(row)}, first_level
            ).to_batches()

    def aggregate_shard(messages: pa.Table) -> pa.Table:
        sums = _ReceivedMessages(messages).sums
        return pa.table(
            {
                "shard": messages["shard"][:1],
                "numbers": [pack([delta_encode(sums.keys), *sums.counts])],
            }
        )

    messages_df = lookup_df.mapInArrow(partition_counts, _MESSAGE_SCHEMA)
    level = first_level
    while level.relays > 1:
        messages_df = _aggregate_relays(_with_relay(messages_df, level), level.below())
        level = level.below()
    return messages_df.groupBy("shard").applyInArrow(
        aggregate_shard, "shard bigint, numbers binary"
    )


def _search_shards(
    shards: DataFrame, quantities: int, questions: DataFrame
) -> DataFrame:
    """Look up the requested keys in the output of `_build_sorted_shards`, returning zeros for missing keys."""

    def search_shard(requests: pa.Table, shard_table: pa.Table) -> pa.Table:
        rows = requests.to_pylist()
        deltas, *counts = (
            unpack(shard_table["numbers"][0].as_py())
            if shard_table
            else np.zeros((1 + quantities, 1), np.uint8)
        )
        keys = np.cumsum(deltas, dtype=np.uint64)
        for row in rows:
            requested_keys = np.cumsum(unpack(row["numbers"])[0], dtype=np.uint64)
            indices = np.searchsorted(keys[:-1], requested_keys)
            is_match = keys[indices] == requested_keys
            row["numbers"] = pack([column[indices] * is_match for column in counts])
        return _message_table(rows)

    return (
        questions.groupBy("shard")
        .cogroup(shards.groupBy("shard"))
        .applyInArrow(search_shard, _MESSAGE_SCHEMA)
    )


def _answers(responses: list[dict], quantities: Sequence[int]) -> list[LookupResult]:
    """Concatenate shard-ordered responses into one result per lookup. Lookups with no requests yet are empty."""
    parts = [[np.zeros((count, 0), np.uint8)] for count in quantities]
    for row in responses:
        parts[int(row["topic"])].append(unpack(row["numbers"]))
    return [list(map(np.concatenate, zip(*lookup_parts))) for lookup_parts in parts]


class _ReceivedMessages:
    """Messages received by one shard or relay, with their counts aggregated by key in `sums`."""

    def __init__(self, messages: pa.Table):
        self._rows = messages.to_pylist()
        payloads = [unpack(row["numbers"]) for row in self._rows]
        offsets = lengths_to_offsets([len(payload[0]) for payload in payloads])
        keys, key_indices, _ = group_values(
            np.concatenate([np.cumsum(payload.pop(0)) for payload in payloads])
        )
        self._entries = np.split(key_indices, offsets[1:-1])
        self.sums = KeyCounts(
            keys, None, np.zeros((len(payloads[0]), len(keys)), np.uint64)
        )
        for total, counts in zip(self.sums.counts, zip(*payloads)):
            np.add.at(total, key_indices, np.concatenate(counts, dtype=np.uint64))

    def answers(self, elect: bool, totals: np.ndarray | None = None) -> pa.Table:
        """Build a response for each chunk with the `totals` for its keys, defaulting to the local sums."""
        totals = self.sums.counts if totals is None else totals
        responses = []
        for row, key_indices in zip(self._rows, self._entries):
            responses.append(row | {"numbers": pack(totals.take(key_indices, axis=1))})
            if elect:
                totals[-1, key_indices] = 0
        return _message_table(responses)


def _sort_by_shard(
    key_counts: KeyCounts, level: _ShuffleLevel
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort entries by shard, the sorted shard IDs, and the shard-local keys in input order."""
    relay_bits = (level.relays - 1).bit_length()
    keys = key_counts.keys >> max(64 - key_counts.key_bits - relay_bits, 0)
    routes = key_counts.routes
    if routes is None:
        keys, remainders = _fast_divmod(keys, level.fan)
        routes = mix_bits(keys)
        routes >>= 1
        routes += remainders
    shard_ids = _fast_divmod(routes, level.fan)[1].astype(np.min_scalar_type(level.fan))
    order = np.argsort(shard_ids, kind="stable")
    return order, shard_ids[order], keys


def _fast_divmod(values: np.ndarray, divisor: int) -> tuple[np.ndarray, np.ndarray]:
    """Return quotients and remainders, avoiding NumPy's modulo, which is several times slower than scalar division."""
    quotients = values // divisor
    multiples = quotients * divisor
    return quotients, np.subtract(values, multiples, out=multiples)


def _partition_by_shard(
    key_counts: KeyCounts, level: _ShuffleLevel
) -> Iterator[tuple[int, np.ndarray | slice, np.ndarray]]:
    """Yield the shard ID, entry indices and delta-encoded shard-local keys for each non-empty shard."""
    if level.span:
        lower_bounds = np.array(
            [shard * level.relays * level.span for shard in range(level.fan)], np.uint64
        )
        offsets = np.append(
            np.searchsorted(key_counts.keys, lower_bounds), len(key_counts.keys)
        )
        for shard in np.flatnonzero(np.diff(offsets)).tolist():
            indices = slice(offsets[shard], offsets[shard + 1])
            yield shard, indices, np.diff(
                key_counts.keys[indices], prepend=lower_bounds[shard]
            )
    else:
        order, shard_ids, keys = _sort_by_shard(key_counts, level)
        starts = np.flatnonzero(np.diff(shard_ids.astype(np.int64), prepend=-1))
        for start, indices in zip(starts, np.split(order, starts[1:])):
            yield int(shard_ids[start]), indices, delta_encode(keys[indices])


def _build_messages(
    chunk_id: int,
    counts_by_topic: CountsByTopic,
    level: _ShuffleLevel,
    first_shard: int = 0,
) -> pa.Table:
    rows = []
    for topic, key_counts in counts_by_topic.items():
        for shard, indices, deltas in _partition_by_shard(key_counts, level):
            payload = pack([deltas, *(counts[indices] for counts in key_counts.counts)])
            rows.append(
                {
                    "chunk": chunk_id,
                    "topic": topic,
                    "shard": first_shard + shard,
                    "numbers": payload,
                }
            )
    return _message_table(rows)


def _restore_key_order(
    responses: list[dict], key_counts: KeyCounts, level: _ShuffleLevel
) -> np.ndarray:
    parts_by_quantity = list(
        zip(*(unpack(response["numbers"]) for response in responses))
    )
    totals = np.zeros(
        (len(parts_by_quantity or key_counts.counts), len(key_counts.keys)), np.int64
    )
    order = slice(None) if level.span else _sort_by_shard(key_counts, level)[0]
    for total, parts in zip(totals, parts_by_quantity):
        total[order] = np.concatenate(parts)
    return totals


def _message_table(rows: list[dict]) -> pa.Table:
    fields = {
        "chunk": pa.int64(),
        "topic": pa.string(),
        "shard": pa.int64(),
        "numbers": pa.binary(),
    }
    return pa.Table.from_pylist(rows, pa.schema(fields))


def delta_encode(keys: np.ndarray) -> np.ndarray:
    """Delta-encode ascending keys so that they take fewer bytes."""
    return np.diff(keys, prepend=np.uint64(0))


def pack(columns: Sequence[np.ndarray]) -> bytes:
    """Compress equal-length unsigned integer arrays, grouping bytes of equal significance into byte planes."""
    widths = [
        max(1, (int(column.max(initial=0)).bit_length() + 7) // 8) for column in columns
    ]
    stream = zstandard.ZstdCompressor(level=1).compressobj(
        sum(widths) * len(columns[0])
    )
    parts = [bytes([len(widths), *widths])]
    for column, width in zip(columns, widths):
        raw_bytes = np.ascontiguousarray(column, column.dtype.newbyteorder("<")).view(
            np.uint8
        )
        for byte_index in range(width):
            plane = raw_bytes[byte_index :: column.itemsize].copy()
            parts += stream.compress(plane), stream.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
    return b"".join([*parts, stream.flush()])


def unpack(packed: bytes) -> list[np.ndarray]:
    """Decompress the arrays written by `pack`, using the smallest dtype that fits each one."""
    widths = packed[1 : 1 + packed[0]]
    frame = packed[1 + packed[0] :]
    planes = iter(
        np.frombuffer(zstandard.decompress(frame), np.uint8).reshape(sum(widths), -1)
    )
    columns = []
    for width in widths:
        *low_planes, high_plane = itertools.islice(planes, width)
        column = high_plane.astype(np.min_scalar_type(256**width - 1))
        for plane in reversed(low_planes):
            column <<= 8
            column |= plane
        columns.append(column)
    return columns
