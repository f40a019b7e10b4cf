"""Tokenization cache that encodes each distinct word once per task instead of at every occurrence."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

# Byte-level BPE pre-tokenization pattern. Each match is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

TOKEN_DTYPE = np.dtype("<u4")

_MAX_CACHE_BYTES = 96 << 20
_CACHE_ENTRY_BYTES = 130

# Byte classes for `_cuts`. In UTF-8, three-byte whitespace starts with E1, E2 or E3, and two-byte whitespace with C2.
_OTHER, _SPACE, _LETTER, _PUNCTUATION, _CONTINUATION = range(5)
_CHAR_CLASSES = np.full(256, _OTHER, np.uint8)
_CHAR_CLASSES[list(b" \t\n\v\f\r")] = _SPACE
_CHAR_CLASSES[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = (
    _LETTER
)
_CHAR_CLASSES[list(b'!"#$%&()*,-./:;?')] = _PUNCTUATION
_CHAR_CLASSES[0x80:0xC0] = _CONTINUATION
_TWO_BYTE_LEAD = 0xC2
_THREE_BYTE_LEADS = (0xE1, 0xE2, 0xE3)


class SegmentCache:
    """Splits texts into segments at guaranteed `SPLIT_PATTERN` boundaries and caches each segment's tokens.

    `encode` maps a list of segments to their tokens, each as the bytes of a `TOKEN_DTYPE` array.
    """

    def __init__(self, encode: Callable[[list[bytes]], Iterable[bytes]]):
        self._encode = encode
        self._known: dict[bytes, bytes] = {}
        self._size = 0

    def tokenize(self, texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated tokens of all `texts` and the offset at which each text's tokens start."""
        data, text_offsets = _get_bytes_and_offsets(texts)
        boundaries = _cuts(data, text_offsets)
        segments = pa.Array.from_buffers(
            texts.type,
            len(boundaries) - 1,
            [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
        )
        segments = segments.dictionary_encode()
        encoded = pa.array(
            self._look_up(segments.dictionary.to_numpy(zero_copy_only=False).tolist()),
            texts.type,
        )
        tokens, offsets = _get_bytes_and_offsets(encoded.take(segments.indices))
        return (
            tokens.view(TOKEN_DTYPE),
            offsets[np.searchsorted(boundaries, text_offsets)] // TOKEN_DTYPE.itemsize,
        )

    def _look_up(self, segments: list[bytes]) -> list[bytes]:
        if self._size > _MAX_CACHE_BYTES:
            self._known, self._size = {}, 0
        results = list(map(self._known.get, segments))
        cache_misses = [index for index, tokens in enumerate(results) if tokens is None]
        for index, tokens in zip(
            cache_misses, self._encode([segments[index] for index in cache_misses])
        ):
            results[index] = self._known[segments[index]] = tokens
            self._size += _CACHE_ENTRY_BYTES + 2 * len(tokens)
        return results


def _get_bytes_and_offsets(
    values: pa.LargeBinaryArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of all `values`, and their offsets."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _cuts(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return split offsets: text boundaries, starts of whitespace runs, and punctuation right after an ASCII letter."""
    classes = np.frombuffer(data.tobytes().translate(_CHAR_CLASSES.tobytes()), np.uint8)
    before, after = classes[:-1], classes[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((after == _SPACE) & (before != _SPACE)) | (
        (after == _PUNCTUATION) & (before == _LETTER)
    )
    ambiguous_offsets = (
        np.flatnonzero((after == _SPACE) & (before == _CONTINUATION)) + 1
    )
    two_back, three_back = (
        data.take(ambiguous_offsets - distance, mode="clip") for distance in (2, 3)
    )
    is_boundary[
        ambiguous_offsets[
            (two_back == _TWO_BYTE_LEAD) | np.isin(three_back, _THREE_BYTE_LEADS)
        ]
    ] = False
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
