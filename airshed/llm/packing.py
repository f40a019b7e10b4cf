"""Pack tokenized documents into as few training sequences as possible, splitting only those that are too long.

Only the length histogram is collected to the driver. The resulting plan maps the n-th piece of each length to a
sequence and offset, and is joined back to the pieces.
"""

import re
from array import array
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from airshed.llm.batches import TextFunction, map_texts
from airshed.llm.linear_grouping import Bins, plan_bins
from airshed.llm.segments import TOKEN_DTYPE, SegmentCache
from airshed.llm.storing import materialize_with_row_ids
from airshed.operators.slices import RangeSlices

_PIECE_TYPE = pa.struct(
    {"piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()}
)
_PIECES_SCHEMA = (
    "pieces array<struct<piece: int, start: bigint, length: bigint, ids: binary>>"
)
_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
)

_LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
# A byte-level vocabulary maps whitespace and non-printable bytes to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if chr(byte).isspace() or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize and split the documents, then assign each piece a sequence and offset."""
    return assign_to_sequences(
        tokenize_and_split(docs, tokenizer_path, capacity, end_id), capacity
    )


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each full `text` with a local byte-level BPE file, append `end_id`, and split it if over `capacity`.

    Returns `doc_id`, the `piece` index, its `start` offset in the document, its `length`, and its token `ids` as
    little-endian uint32. Only the first piece can be shorter than `capacity`. Special token strings are treated as
    plain text, and null or empty text yields only `end_id`. Null document IDs are allowed, duplicate rows produce
    duplicate pieces, and other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    _require_byte_level(Tokenizer.from_str(tokenizer_json))
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def split_into_pieces(tokens: np.ndarray) -> list[tuple]:
        ids = np.append(tokens, end_id).astype(TOKEN_DTYPE)
        ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        bounds = enumerate(zip([0, *ends], ends))
        return [
            (piece, start, end - start, ids[start:end].tobytes())
            for piece, (start, end) in bounds
        ]

    def make_batch_tokenizer() -> TextFunction:
        tokenizer = Tokenizer.from_str(tokenizer_broadcast.value)
        tokenizer.encode_special_tokens = True
        tokenizer.no_padding()
        tokenizer.no_truncation()
        # Disable the built-in cache: it outlives the model, so a reused worker would leak memory with every task.
        tokenizer.model._resize_cache(0)
        cache = SegmentCache(lambda segments: _encode(tokenizer, segments))

        def tokenize_batch(texts: pa.Array) -> list[pa.Array]:
            tokens, offsets = cache.tokenize(texts)
            return [
                pa.array(
                    [
                        split_into_pieces(doc_tokens)
                        for doc_tokens in np.split(tokens, offsets[1:-1])
                    ],
                    pa.list_(_PIECE_TYPE),
                )
            ]

        return tokenize_batch

    return map_texts(
        docs.select("doc_id", "text"), _PIECES_SCHEMA, make_batch_tokenizer
    ).select("doc_id", F.inline("pieces"))


def assign_to_sequences(
    pieces: DataFrame,
    capacity: int = 2048,
    large_fraction: float = 0.25,
    groups: int = 256,
) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with a `doc_id` and a `length` from 1 to `capacity`.

    Sequences are numbered from 0 and filled without gaps; see `plan_bins` for the other parameters. Pieces of equal
    length are assigned in order of their `doc_id` hash. All rows and their other columns are preserved.
    """
    pieces = pieces.drop("sequence_id", "offset")
    keyed_df = pieces.select(
        F.col("length").cast("bigint"),
        F.xxhash64("doc_id").alias("turn"),
        F.struct("*").alias("all"),
    )
    keyed_df = materialize_with_row_ids(keyed_df, "row")
    is_valid_length = F.col("length").between(1, capacity)
    histogram = dict(
        keyed_df.groupBy(F.when(is_valid_length, F.col("length"))).count().collect()
    )
    if None in histogram:
        raise ValueError(f"every length must be between 1 and {capacity}")
    placements_df = pieces.sparkSession.createDataFrame(
        _places(plan_bins(histogram, capacity, large_fraction, groups))
    )
    ranked_df = RangeSlices(keyed_df, ["length"], ["turn", "row"]).running_total(
        keyed_df, F.lit(1), "rank"
    )
    return (
        ranked_df.join(F.broadcast(placements_df), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "`all`.*",
            "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
            "first_offset + (rank - first_rank) % copies * length AS offset",
        )
    )


def assemble_sequences(assigned_df: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its pieces' `doc_ids`, `lengths` and concatenated token `ids`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        assigned_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        )
    )


def _require_byte_level(tokenizer: Tokenizer) -> None:
    pre_tokenizer = tokenizer.pre_tokenizer
    is_supported = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    if tokenizer.normalizer is not None or not is_supported:
        raise ValueError(
            "the tokenizer must be byte-level, without a normalizer or an added space"
        )


def _encode(tokenizer: Tokenizer, segments: list[bytes]) -> Iterator[bytes]:
    """Yield each segment's token IDs as bytes. Plain Latin words skip pre-tokenization, which is twice as fast."""
    apply_bpe = tokenizer.model.tokenize
    for segment in segments:
        text = segment.decode(errors="replace")
        if _LATIN_WORD.fullmatch(text):
            yield array(
                "I",
                [
                    token.id
                    for token in apply_bpe(
                        segment.decode("latin-1").translate(_BYTE_TO_UNICODE)
                    )
                ],
            ).tobytes()
        else:
            yield array(
                "I", tokenizer.encode(text, add_special_tokens=False).ids
            ).tobytes()


def _places(plan: list[Bins]) -> pa.Table:
    """Build a lookup table mapping each length's 1-based rank ranges to sequences, with `copies` pieces in each."""
    placements = []
    assigned_counts = Counter()
    sequence_id = 0
    for bins in plan:
        offset = 0
        for length, copies in bins.contents:
            first_rank = assigned_counts[length] + 1
            assigned_counts[length] += bins.count * copies
            placements.append(
                (
                    length,
                    first_rank,
                    assigned_counts[length] + 1,
                    copies,
                    sequence_id,
                    offset,
                )
            )
            offset += length * copies
        sequence_id += bins.count
    return pa.table(
        list(np.array(placements, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T),
        list(_PLACEMENT_COLUMNS),
    )
