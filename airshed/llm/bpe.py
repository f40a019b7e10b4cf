"""Byte-level BPE encoding and decoding as a tree reduction.

Token lists form a monoid under `join`, so a piece of text is encoded by encoding its halves and joining them. The
join relies on this property: a token list is a valid BPE encoding if and only if every adjacent token pair is one
(Berglund and van der Merwe, 2023). If re-encoding a window around the boundary leaves the window's first and last
tokens unchanged, all adjacent pairs are therefore valid and no token outside the window can change.
"""

import base64
import functools
import sys
from array import array
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.batches import TextFunction, list_array, map_texts
from airshed.llm.segments import SPLIT_PATTERN, SegmentCache

# The vocabulary is broadcast to every task, so its size is capped.
MAX_VOCABULARY = 1_000_000

_LEAF_BYTES = 12
_LEAF_TOKENS = 1024
_MAX_STRIDE = 8
_MERGE_CACHE_SIZE = 1 << 17
_NO_TOKEN = 1 << 32

Tokens = tuple[int, ...]


def load_ranks(path: str) -> dict[bytes, int]:
    """Load token ranks from a local `.tiktoken` file. A rank is both the token ID and its merge priority."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def encode_documents(
    docs_df: DataFrame, ranks: dict[bytes, int], with_decoded: bool = False
) -> DataFrame:
    """Replace `text` with its token `ids`, without special tokens. `with_decoded` also adds the `decoded` bytes.

    Null or empty text yields no IDs, and long text is never truncated. All rows and other columns are preserved.
    """
    codec_factory = _broadcast_codec_factory(docs_df, ranks)

    def build_encoder() -> TextFunction:
        codec = codec_factory()
        cache = SegmentCache(
            lambda segments: [
                array("I", codec.encode(segment)).tobytes() for segment in segments
            ]
        )

        def encode_batch(texts: pa.Array) -> list[pa.Array]:
            tokens, offsets = cache.tokenize(texts)
            ids = list_array(offsets, tokens.view(np.int32))
            return [ids, _decode_all(codec, ids)] if with_decoded else [ids]

        return encode_batch

    return map_texts(
        docs_df,
        "ids array<int>, decoded binary" if with_decoded else "ids array<int>",
        build_encoder,
    )


def decode_documents(docs_df: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Decode `ids` into a binary `decoded` column, which is null if `ids` is null or has a null or unknown ID."""
    codec_factory = _broadcast_codec_factory(docs_df, ranks)

    @F.arrow_udf("binary")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = codec_factory()
        for ids in batches:
            yield _decode_all(codec, ids)

    return docs_df.withColumn("decoded", decode_udf("ids"))


def _broadcast_codec_factory(
    docs_df: DataFrame, ranks: dict[bytes, int]
) -> Callable[[], "TreeCodec"]:
    if len(ranks) > MAX_VOCABULARY or any(
        bytes([byte]) not in ranks for byte in range(256)
    ):
        raise ValueError(
            f"a vocabulary needs every single byte and may have at most {MAX_VOCABULARY} tokens"
        )
    broadcast_ranks = docs_df.sparkSession.sparkContext.broadcast(ranks)
    pattern = _split_pattern()
    return lambda: TreeCodec(broadcast_ranks.value, pattern)


@functools.cache
def _split_pattern() -> str:
    """Return `SPLIT_PATTERN` adjusted to match tiktoken, excluding letters and numbers newer than its Unicode tables."""
    alnum_pattern = r"[\p{L}\p{N}]"
    alnum_chars = regex.findall(
        alnum_pattern, "".join(map(chr, range(sys.maxunicode + 1)))
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "sieve", pat_str=alnum_pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    unsupported = set(map(ord, alnum_chars)) - set(
        map(ord, encoding.decode(encoding.encode_ordinary("".join(alnum_chars))))
    )
    starts, ends = (
        sorted(code for code in unsupported if code + step not in unsupported)
        for step in (-1, 1)
    )
    ranges = "".join(f"{chr(start)}-{chr(end)}" for start, end in zip(starts, ends))
    return (
        regex.sub(r"\\p\{[LN]\}", rf"[\g<0>--[{ranges}]]", SPLIT_PATTERN)
        if unsupported
        else SPLIT_PATTERN
    )


def _decode_all(codec: "TreeCodec", id_lists: pa.ListArray) -> pa.Array:
    def decode_row(ids: pa.ListScalar) -> bytes | None:
        try:
            return (
                codec.decode(ids.values.fill_null(-1).to_numpy().tolist())
                if ids.is_valid
                else None
            )
        except KeyError:
            return None

    return pa.array([decode_row(ids) for ids in id_lists], pa.binary())


class TreeCodec:
    """Tree-reduction BPE encoder and decoder for a single vocabulary."""

    def __init__(
        self,
        ranks: dict[bytes, int],
        pattern: str = SPLIT_PATTERN,
        leaf_bytes: int = _LEAF_BYTES,
    ):
        self._ranks, self._leaf_bytes = ranks, leaf_bytes
        self._bytes_of = {rank: token for token, rank in ranks.items()}.__getitem__
        self._pieces = regex.compile(pattern, regex.VERSION1).findall
        self._merged = functools.lru_cache(_MERGE_CACHE_SIZE)(
            functools.partial(merge, ranks)
        )

    def encode(self, text: bytes) -> list[int]:
        """Encode text as token IDs. A piece found in the vocabulary becomes a single token, bypassing BPE merges."""
        tokens = []
        for piece in map(str.encode, self._pieces(text.decode(errors="replace"))):
            tokens += (
                (self._ranks[piece],) if piece in self._ranks else self.reduce(piece)
            )
        return tokens

    def decode(self, tokens: Tokens | list[int]) -> bytes:
        """Decode token IDs to bytes by recursively decoding each half and concatenating the results."""
        if len(tokens) <= _LEAF_TOKENS:
            return b"".join(map(self._bytes_of, tokens))
        middle = len(tokens) // 2
        return self.decode(tokens[:middle]) + self.decode(tokens[middle:])

    def reduce(self, piece: bytes) -> Tokens:
        """Encode a piece by recursively encoding each half and joining the results."""
        if len(piece) <= self._leaf_bytes:
            return self._merged(piece)
        middle = len(piece) // 2
        return self.join(self.reduce(piece[:middle]), self.reduce(piece[middle:]))

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Join adjacent encodings by re-encoding a boundary window, expanding each side whose outer token changes.

        In a run of one repeated character, a change propagates through all of `right`. Once the window's first token is
        stable, everything up to its end is a valid encoding, so the window slides forward without a full re-encode.
        """
        tokens = list(left)
        consumed = 0
        lookbehind = 1
        lookahead = 1
        while consumed < len(right):
            window = (*tokens[-lookbehind:], *right[consumed : consumed + lookahead])
            merged = self._merged(self.decode(window))
            if lookbehind < len(tokens) and merged[0] != window[0]:
                lookbehind *= 2
                continue
            tokens[-lookbehind:], consumed = merged, consumed + lookahead
            if merged[-1] == window[-1]:
                break
            lookbehind = 1
            lookahead = min(2 * lookahead, _MAX_STRIDE)
        return (*tokens, *right[consumed:])


def merge(ranks: dict[bytes, int], content: bytes) -> Tokens:
    """Apply naive quadratic BPE: repeatedly merge the lowest-ranked adjacent pair, taking the leftmost on ties."""
    get_rank = ranks.get
    parts = [content[index : index + 1] for index in range(len(content))]
    pair_ranks = [
        get_rank(content[index : index + 2], _NO_TOKEN)
        for index in range(len(content) - 1)
    ]
    while pair_ranks and (min_rank := min(pair_ranks)) != _NO_TOKEN:
        index = pair_ranks.index(min_rank)
        merged = parts[index] = parts[index] + parts.pop(index + 1)
        del pair_ranks[index]
        if index:
            pair_ranks[index - 1] = get_rank(parts[index - 1] + merged, _NO_TOKEN)
        if index < len(pair_ranks):
            pair_ranks[index] = get_rank(merged + parts[index + 1], _NO_TOKEN)
    return tuple(map(get_rank, parts))
