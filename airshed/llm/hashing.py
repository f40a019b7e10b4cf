"""Word splitting, 64-bit hashing of word sequences, and grouping by hash."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from airshed.functions.mixing import combine_hashes, mix_bits
from airshed.llm.batches import lengths_to_offsets

# Regex matching a word in SQL. `bytes.split()` splits on exactly the same six whitespace characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_IS_SPACE = bytes(bytes([byte]).isspace() for byte in range(256))

# Words up to this length use vectorized hashing, eight bytes at a time.
_MAX_SHORT_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word in the text."""
    is_space = np.frombuffer(b"".join([b" ", text, b" "]).translate(_IS_SPACE), bool)
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    return boundaries[0::2].copy(), boundaries[1::2].copy()


def word_count(texts: pa.LargeBinaryArray) -> int:
    """Return the total number of words across all texts."""
    return len(word_bounds(b" ".join(texts.to_pylist()))[0])


def word_hashes(texts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and each text's offset into it."""
    buffer, starts, ends, offsets = concat_texts_with_bounds(texts)
    return span_hashes(buffer, starts, ends), offsets


def concat_texts_with_bounds(
    texts: Iterable[bytes],
) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Concatenate the texts and return the buffer, its `word_bounds`, and each text's offset in words."""
    texts = list(texts)
    buffer = b" ".join([*texts, b" " * 8])
    starts, ends = word_bounds(buffer)
    return (
        buffer,
        starts,
        ends,
        np.searchsorted(starts, lengths_to_offsets([len(text) + 1 for text in texts])),
    )


def span_hashes(buffer: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each word span in a padded buffer from `concat_texts_with_bounds`."""
    uint64_view = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=1)
    lengths = ends - starts
    hashes, pending = lengths.astype(np.uint64), slice(None)
    for offset in range(0, _MAX_SHORT_WORD_BYTES, 8):
        block = uint64_view[starts[pending] + offset] & _LOW_BYTE_MASKS.take(
            lengths[pending] - offset, mode="clip"
        )
        hashes[pending] = combine_hashes(hashes[pending], block)
        pending = np.flatnonzero(lengths > offset + 8)
    hashes[pending] = [
        xxhash.xxh3_64_intdigest(buffer[starts[i] : ends[i]]) for i in pending
    ]
    return hashes


def window_hashes(words: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """Hash each sliding window of `length` words by doubling the width. Different seeds give independent hashes."""
    hashes, width = mix_bits(words + seed), 1
    while width < length:
        step = min(width, length - width)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        width = width + step
    return hashes


class Groups(NamedTuple):
    """Sorted `distinct` values, the inverse index into them (`entry`), and the input's stable argsort (`order`)."""

    distinct: np.ndarray
    entry: np.ndarray
    order: np.ndarray


def group_values(values: np.ndarray) -> Groups:
    """Group unsigned 64-bit values.

    A plain sort is several times faster than argsort, so each index is packed into the low bits of its value.
    Values that differ only in the overwritten bits are reordered in a second pass.
    """
    index_bits = len(values).bit_length()
    leading_zeros = 64 - int(values.max(initial=1)).bit_length()
    order = values << leading_zeros
    order &= 2**64 - 2**index_bits
    order |= np.arange(len(values), dtype=np.min_scalar_type(len(values)))
    order.sort()
    order &= 2**index_bits - 1
    order = order.view(np.int64)
    sorted_values = values[order]
    if (sorted_values[1:] < sorted_values[:-1]).any():
        order = order[np.argsort(sorted_values, kind="stable")]
        sorted_values = values[order]
    is_group_start = np.ones(len(values), bool)
    inverse = np.empty(len(values), np.int64)
    is_group_start[1:] = sorted_values[1:] != sorted_values[:-1]
    inverse[order] = np.cumsum(is_group_start) - 1
    return Groups(sorted_values[np.flatnonzero(is_group_start)], inverse, order)
