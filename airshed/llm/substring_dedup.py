"""Substring deduplication across a corpus using fixed-block anchors.

1. Each document is split into non-overlapping blocks of half a window, so every window contains a full block.
   These blocks are the *anchors* of a sharded index.
2. The block-length n-gram at every word position probes that index. It is a *hit* if it matches an anchor
   elsewhere, which makes that anchor a hit too. Both occurrences of a duplicate window therefore contain a hit.
3. Each hit is extended left and right to every window that contains it. Candidate windows that match
   another candidate are merged into maximal repeats.

Hits are never extended pairwise, which would be quadratic for a passage shared by thousands of documents.
Instead, candidates are grouped by a 64-bit fingerprint, within a shard selected by a second fingerprint. The
false positive probability per window is at most 1e-13 for a billion words, and 1e-8 for 100 TB.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from airshed.llm.batches import (
    list_array,
    lengths_to_offsets,
    alias_columns_by_position,
    rename_columns,
    get_text_bytes,
)
from airshed.llm.count_join import (
    ChunkedDocuments,
    SizingConfig,
    KeyCounts,
    TotalsFunction,
)
from airshed.llm.hashing import (
    group_values,
    window_hashes,
    word_bounds,
    word_count,
    word_hashes,
)

_ADDED_COLUMNS_DDL = "n_words bigint, n_removed bigint, repeats array<struct<start: bigint, end: bigint>>"

# A hash collision only adds a few extra candidate windows, so short probe keys are sufficient.
_PROBE_KEY_BITS = 32


def remove_repeats(
    docs: DataFrame, window: int = 35, sizing: SizingConfig = SizingConfig()
) -> DataFrame:
    """Remove from `text` every sequence of `window` words that occurs more than once in the corpus.

    All occurrences are removed, including those within one document or in duplicate rows, and all are detected on
    the original input. Adds `n_words`, `n_removed` and the maximal `repeats` as word positions, end exclusive.
    Whitespace in the remaining text is preserved. Every row is returned with its other columns, which may contain
    nulls. Null or empty text has zero words and is left unchanged. Long texts are never truncated.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    added_schema = StructType.fromDDL(_ADDED_COLUMNS_DDL)
    docs, original_names = alias_columns_by_position(docs.drop(*added_schema.names))

    def dedup_batch(batch: pa.RecordBatch, get_totals: TotalsFunction) -> pa.Table:
        words = _ChunkWords(batch, window)
        return _remove_words(batch, words, words.repeated(get_totals))

    chunks = ChunkedDocuments(
        docs, lambda batch: (batch, word_count(get_text_bytes(batch))), sizing
    )
    chunks.add_up(lambda batch, _: {"blocks": _ChunkWords(batch, window).probes})
    chunks.add_up(
        lambda batch, get_totals: {
            "windows": _ChunkWords(batch, window).extensions(get_totals)[0]
        }
    )
    return rename_columns(
        chunks.map(dedup_batch, StructType(docs.schema.fields + added_schema.fields)),
        original_names,
    )


class _ChunkWords:
    """The words of one chunk, indexed consecutively across its documents."""

    def __init__(self, batch: pa.RecordBatch, window: int):
        self.texts = get_text_bytes(batch).to_pylist()
        self._hashes, self.offsets = word_hashes(self.texts)
        self._window = window
        self._block = (window + 1) // 2
        lengths = np.diff(self.offsets)
        self.place = np.arange(len(self._hashes)) - np.repeat(
            self.offsets[:-1], lengths
        )
        self.remaining = np.repeat(lengths, lengths) - self.place

        self._probed = np.flatnonzero(self.remaining >= self._block)
        rolling_hashes = window_hashes(self._hashes, self._block)[self._probed]
        block_keys, self._block_of, _ = group_values(rolling_hashes)
        probe_counts = np.bincount(self._block_of)
        is_anchor = np.zeros(len(block_keys), bool)
        is_anchor[self._block_of[self.place[self._probed] % self._block == 0]] = True
        self.probes = KeyCounts(
            block_keys,
            block_keys,
            [is_anchor, np.minimum(probe_counts, 2)],
            _PROBE_KEY_BITS,
        )

    def extensions(
        self, get_totals: TotalsFunction
    ) -> tuple[KeyCounts, np.ndarray, np.ndarray]:
        """Return the key counts, start positions and key indices of the windows that contain a hit."""
        anchor_counts, probe_counts = get_totals("blocks", self.probes)
        hits = self._probed[((anchor_counts > 0) & (probe_counts > 1))[self._block_of]]
        contains_hit = self._covered(
            np.maximum(hits - (self._window - self._block), 0), hits + 1
        )
        starts = np.flatnonzero(contains_hit & (self.remaining >= self._window))

        in_window = self._covered(starts, starts + self._window)
        packed_hashes = self._hashes[in_window]
        packed_starts = np.cumsum(in_window)[starts] - 1
        key_hashes, shard_hashes = (
            window_hashes(packed_hashes, self._window, seed)[packed_starts]
            for seed in (1, 2)
        )
        keys, key_indices, _ = group_values(key_hashes)
        shard_keys = np.empty_like(keys)
        shard_keys[key_indices] = shard_hashes
        return (
            KeyCounts(keys, shard_keys, [np.minimum(np.bincount(key_indices), 2)]),
            starts,
            key_indices,
        )

    def repeated(self, get_totals: TotalsFunction) -> np.ndarray:
        """Return a mask of the words covered by a window that occurs more than once."""
        window_counts, starts, key_indices = self.extensions(get_totals)
        starts = starts[get_totals("windows", window_counts)[0][key_indices] > 1]
        return self._covered(starts, starts + self._window)

    def _covered(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        size = len(self._hashes) + 1
        return (
            np.cumsum(
                np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
            )[:-1]
            > 0
        )


def _remove_words(
    batch: pa.RecordBatch, words: _ChunkWords, is_removed: np.ndarray
) -> pa.Table:
    first_idx = np.flatnonzero(
        is_removed & ((words.place == 0) | ~np.roll(is_removed, 1))
    )
    last_idx = np.flatnonzero(
        is_removed & ((words.remaining == 1) | ~np.roll(is_removed, -1))
    )
    starts = words.place[first_idx]
    ends = words.place[last_idx] + 1
    bounds = np.searchsorted(first_idx, words.offsets)
    texts = [
        _remove_spans(text, starts[low:high], ends[low:high]) if high > low else text
        for text, low, high in zip(words.texts, bounds, bounds[1:])
    ]
    null_mask = batch["text"].is_null().to_numpy(zero_copy_only=False)
    columns = dict(zip(batch.schema.names, batch.columns)) | {
        "text": pa.array(texts, pa.binary(), mask=null_mask).view(pa.string()),
        "n_words": np.diff(words.offsets),
        "n_removed": np.diff(lengths_to_offsets(is_removed)[words.offsets]),
        "repeats": list_array(
            bounds, pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        ),
    }
    return pa.table(columns)


def _remove_spans(text: bytes, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """Remove the given word spans along with their trailing whitespace."""
    offsets = np.append(word_bounds(text)[0], len(text))
    cleaned = b"".join(
        text[low:high]
        for low, high in zip([0, *offsets[ends]], [*offsets[starts], len(text)])
    )
    return cleaned.rstrip() if offsets[ends[-1]] == len(text) else cleaned
