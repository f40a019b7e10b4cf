"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998) with sharded training and scoring.

Each word seen at least three times in training gets its own token. A rarer word is replaced by its word shape, such
as `Aa,` or `9.9`, and shares that token's probability with all rare words. A consecutively repeated word is replaced
by a run-length token, because an n-gram model cannot otherwise distinguish degenerate repetition from normal text.

Words, shapes and n-grams are keyed by 64-bit hashes, so no single node has to hold the vocabulary. With a billion
n-grams, about one lookup in twenty billion hits a hash collision. The model is stored as packed, sorted hashes with
their counts, at about seven bytes per n-gram.
"""

from __future__ import annotations

import functools
import string
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StructType

from airshed.functions.mixing import combine_hashes, mix_bits
from airshed.llm.batches import (
    lengths_to_offsets,
    alias_columns_by_position,
    rename_columns,
    get_text_bytes,
)
from airshed.llm.count_join import (
    LookupResult,
    ChunkedDocuments,
    Lookup,
    LookupChain,
    SizingConfig,
    CountsByTopic,
    KeyCounts,
    TotalsFunction,
    delta_encode,
    pack,
    unpack,
)
from airshed.llm.hashing import (
    group_values,
    concat_texts_with_bounds,
    span_hashes,
    word_hashes,
)
from airshed.llm.storing import materialize_with_cleanup
from airshed.schema import LONG, make_struct

# Special token IDs. The IDs after these encode run lengths.
START, END = 1, 2
_LONGEST_RUN = 6
_MARKS = np.arange(END + _LONGEST_RUN + 1, dtype=np.uint64)

# Large chunks reduce duplicate n-gram lookups.
SIZING = SizingConfig(chunk_bytes=12 << 20, shard_keys=2_500_000)

# Rarer words are excluded from the vocabulary so that the model learns the shapes of rare words.
_MIN_WORD_COUNT = 3

# Longer n-grams are looked up one size at a time, and only if both their prefix and suffix were seen in training.
_ALWAYS_ASKED = 2

# Non-ASCII bytes: lead bytes of the UTF-8 symbol, special and emoji blocks count as symbols, the rest as letters.
_HIGH_BYTES = b"".join(
    b"^" if byte in (0xE2, 0xEF, 0xF0) else b"a" for byte in range(0x80, 0x100)
)
_CLASSES = bytes.maketrans(
    (string.ascii_uppercase + string.ascii_lowercase + string.digits).encode()
    + bytes(range(0x80, 0x100)),
    b"A" * 26 + b"a" * 26 + b"9" * 10 + _HIGH_BYTES,
)

# Per-n-gram statistics: its count and, as a context, the sum of its successors' counts and the number of successors
# with a count of 1, 2 and 3+.
_STATISTICS = ("count", "followers", "once", "twice", "often")
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Each model row holds a block of same-size n-grams. `census[c]` is the number with count c, with counts capped at 5.
# Rows of size 0 hold the statistics of the `empty` context and the numbers of words, shapes and rare words.
_MODEL = make_struct(
    size=LONG,
    numbers=BinaryType(),
    census=ArrayType(LONG),
    empty=ArrayType(LONG),
    vocabulary=ArrayType(LONG),
)
_CENSUS_SIZE = 6

# Columns that replace `text` in an encoded chunk.
_CODED = ["n_words", "coded"]

# N-grams per hashing batch, small enough for the working arrays to fit in the CPU cache.
_HASHED_TOGETHER = 16_384

_Found = tuple[LookupResult, np.ndarray]


@dataclass(frozen=True)
class Vocabulary:
    """Distinct counts of the in-vocabulary words, word shapes and rare words seen in training."""

    n_words: int
    n_shapes: int
    rare_words: int

    @property
    def n_tokens(self) -> int:
        """Number of predictable tokens: words, shapes, run lengths, `END` and one token for all unseen shapes."""
        return self.n_words + self.n_shapes + _LONGEST_RUN + 2


@dataclass(frozen=True)
class KneserNey:
    """A trained model. `counts` is a distributed table; `discounts[n - 1][min(c, 3)]` is subtracted from count c."""

    vocabulary: Vocabulary
    counts: DataFrame
    n_ngrams: int
    discounts: np.ndarray
    empty_context: tuple[int, ...]

    @staticmethod
    def train(
        docs: DataFrame, order: int = 3, sizing: SizingConfig = SIZING
    ) -> KneserNey:
        """Train on all n-grams in `text`. Nulls are treated as empty text, and empty input gives a uniform model."""
        if order < 1:
            raise ValueError("order must be at least 1")

        def count_ngrams(
            size: int, batch: pa.RecordBatch, totals: TotalsFunction
        ) -> CountsByTopic:
            return {f"{size}-grams": _TrainingChunk(batch, totals, order).tally(size)}

        def build_counts() -> DataFrame:
            chunks = ChunkedDocuments(
                docs.select("text"), _ChunkWords.coded, sizing, by_range=True
            )
            chunks.add_up(lambda batch, _: _ChunkWords(batch).tallies(), elect=True)
            for size in range(order, 0, -1):
                chunks.add_up(functools.partial(count_ngrams, size), elect=True)
            return chunks.map(
                lambda batch, totals: _TrainingChunk(batch, totals, order).model_rows(),
                _MODEL,
            )

        def sum_elementwise(name: str, length: int) -> Column:
            return F.array(*(F.sum(F.get(name, i)) for i in range(length))).alias(name)

        counts = materialize_with_cleanup(docs.sparkSession, build_counts)
        count_histograms = [[0] * _CENSUS_SIZE] * order
        vocabulary = Vocabulary(0, 0, 0)
        empty_context = (0,) * len(_STATISTICS)
        agg_exprs = (
            sum_elementwise("census", _CENSUS_SIZE),
            sum_elementwise("empty", len(_STATISTICS)),
            sum_elementwise("vocabulary", 3),
        )
        for row in counts.groupBy("size").agg(*agg_exprs).collect():
            if row.size:
                count_histograms[row.size - 1] = row.census
            else:
                vocabulary = Vocabulary(*row.vocabulary)
                empty_context = tuple(row.empty)
        discounts = np.array(
            [_estimate_discounts(histogram[1:5]) for histogram in count_histograms]
        )
        return KneserNey(
            vocabulary,
            counts,
            sum(map(sum, count_histograms)),
            discounts,
            empty_context,
        )

    def perplexities(self, docs: DataFrame, sizing: SizingConfig = SIZING) -> DataFrame:
        """Replace `text` with `n_tokens` and `perplexity`. Null or empty text is scored as a single `END` token."""
        return self.scorer(docs, sizing)()

    def scorer(
        self, docs: DataFrame, sizing: SizingConfig = SIZING
    ) -> Callable[[], DataFrame]:
        """Eagerly build a sorted copy of `counts` and return a function that computes the `perplexities` of `docs`."""
        discounts = self.discounts
        order = len(self.discounts)
        empty_context = self.empty_context
        uniform_prob = 1 / self.vocabulary.n_tokens
        rare_weight = 1 / (self.vocabulary.rare_words + 1)
        score_schema = StructType.fromDDL("n_tokens bigint, perplexity double")
        docs, original_names = alias_columns_by_position(docs.drop(*score_schema.names))
        schema = StructType(docs.drop("text").schema.fields + score_schema.fields)

        def score_batch(
            batch: pa.RecordBatch, lookup_results: Sequence[LookupResult]
        ) -> pa.Table:
            chunk = _ScoringChunk(batch, lookup_results)
            log_probs = chunk.probabilities(discounts, empty_context, uniform_prob)
            log_probs *= chunk.shares(rare_weight)
            np.log(log_probs, out=log_probs)
            log_probs[chunk.starts] = 0
            perplexities = np.exp(
                -np.add.reduceat(log_probs, chunk.starts) / chunk.lengths
            )
            return pa.table(
                [*batch.drop_columns(_CODED).columns, chunk.lengths, perplexities],
                schema.names,
            )

        def build_lookup(size: int) -> Lookup:
            def get_lookup_keys(
                batch: pa.RecordBatch, lookup_results: Sequence[LookupResult]
            ) -> np.ndarray:
                return _ScoringChunk(batch, lookup_results).question(size)

            ngrams_df = self.counts.filter(F.col("size") == size).select("numbers")
            return Lookup(
                ngrams_df, _statistics, _n_statistics(size, order), get_lookup_keys
            )

        lookups = LookupChain(
            docs,
            _ChunkWords.coded,
            [build_lookup(size) for size in range(1, order + 1)],
            self.n_ngrams,
            sizing,
        )
        return lambda: rename_columns(lookups.map(score_batch, schema), original_names)


class _ChunkWords:
    """The dictionary-encoded texts of one chunk. Each document is `START` (not predicted), its words, and `END`.

    `symbols` holds the sorted keys: special tokens first, then all word and shape hashes. `shapes` holds indices into
    `symbols`, and `shape_entry` maps each word to an index into `shapes`.
    """

    def __init__(self, batch: pa.RecordBatch):
        packed_symbols, packed_shapes, self._entry, self._repeated = batch["coded"][
            0
        ].as_py()
        (deltas, self.shape_entry), (self.shapes,) = unpack(packed_symbols), unpack(
            packed_shapes
        )
        self.symbols = np.cumsum(deltas, dtype=np.uint64)
        self.is_word = np.arange(len(deltas)) >= len(_MARKS)
        self.is_word[self.shapes] = False

    @staticmethod
    def coded(batch: pa.RecordBatch) -> tuple[pa.RecordBatch, int]:
        """Split and hash the texts once for all later steps. The first row stores the encoded words of all rows."""
        buffer, starts, ends, offsets = concat_texts_with_bounds(
            get_text_bytes(batch).to_pylist()
        )
        words, word_indices, _ = group_values(span_hashes(buffer, starts, ends))
        shapes = word_hashes(
            [
                _word_shapes(
                    buffer, starts, _representative_positions(word_indices, len(words))
                )
            ]
        )[0]
        shapes, word_to_shape, _ = group_values(
            mix_bits(shapes)
        )  # Rehash so shape `a` doesn't collide with word `a`.
        symbols, symbol_indices, _ = group_values(
            np.concatenate([words, shapes, _MARKS])
        )
        symbol_to_shape = np.zeros(len(symbols), np.int64)
        symbol_to_shape[symbol_indices[: len(words)]] = word_to_shape
        codes = symbol_indices.astype(np.min_scalar_type(len(symbols)))[word_indices]
        codes = np.insert(
            codes, np.repeat(offsets, 2)[1:-1], np.tile([START, END], batch.num_rows)
        )
        repeat_positions, run_lengths = _find_repeat_runs(codes)
        repeated_codes, codes[repeat_positions] = (
            codes[repeat_positions],
            END + run_lengths,
        )
        parts = (
            [delta_encode(symbols), symbol_to_shape],
            [symbol_indices[len(words) : -len(_MARKS)]],
            [codes],
            [repeated_codes],
        )
        passthrough = batch.drop_columns("text")
        encoded = pa.array([list(map(pack, parts))] + [None] * (batch.num_rows - 1))
        return pa.record_batch(
            [*passthrough.columns, np.diff(offsets), encoded],
            passthrough.column_names + _CODED,
        ), len(codes)

    def entry(self) -> np.ndarray:
        """Return the symbol index at each position. Consecutively repeated words map to run-length tokens."""
        return unpack(self._entry)[0]

    def tallies(self) -> CountsByTopic:
        """Return the chunk's word counts and distinct shapes."""
        counts = np.bincount(
            np.concatenate([self.entry(), *unpack(self._repeated)]),
            minlength=len(self.symbols),
        )
        word_counts = _counts_with_candidacy(
            self.symbols[self.is_word], counts[self.is_word]
        )
        return {
            "words": word_counts,
            "shapes": _counts_with_candidacy(self.symbols[self.shapes]),
        }


class _ChunkTokens(ABC):
    """The tokens of one chunk: its `_ChunkWords`, with rare words replaced by their shapes."""

    def __init__(self, batch: pa.RecordBatch):
        self._text = _ChunkWords(batch)
        self.lengths = batch["n_words"].to_numpy() + 1
        self.starts = lengths_to_offsets(self.lengths + 1)[:-1]

    @abstractmethod
    def _is_known(self) -> np.ndarray:
        """Return a mask of the distinct words that are in the vocabulary."""

    @functools.cached_property
    def _symbol(self) -> np.ndarray:
        """The symbol index of each token."""
        text = self._text
        symbol_to_token = np.arange(len(self._text.symbols))
        rare_indices = symbol_to_token[text.is_word][~self._is_known()]
        symbol_to_token[rare_indices] = text.shapes[text.shape_entry[rare_indices]]
        return symbol_to_token[text.entry()]

    def _fingerprints(self, size: int, ends: np.ndarray | None = None) -> np.ndarray:
        """Hash the n-grams ending at `ends` (default: every token), left-padding each document with `START`."""
        ends = np.arange(len(self._symbol)) if ends is None else ends
        symbols = self._text.symbols
        initial_hashes = mix_bits(self._text.symbols)

        def hash_ngrams(length: int, positions: np.ndarray) -> np.ndarray:
            last_tokens = self._symbol.take(positions)
            if length == 1:
                return initial_hashes.take(last_tokens)
            return combine_hashes(
                hash_ngrams(length - 1, positions - (last_tokens != START)),
                symbols.take(last_tokens),
            )

        return np.concatenate(
            [
                hash_ngrams(size, part)
                for part in np.array_split(ends, len(ends) // _HASHED_TOGETHER + 1)
            ]
        )


class _TrainingChunk(_ChunkTokens):
    """Counts the n-grams in one chunk. Among the chunks containing an n-gram, one is elected as owner and emits it."""

    def __init__(self, batch: pa.RecordBatch, totals: TotalsFunction, order: int):
        super().__init__(batch)
        self._totals, self._order = totals, order

    def tally(self, size: int) -> KeyCounts:
        """Return the chunk's partial n-gram statistics. The next larger size must already be aggregated.

        Lower orders use continuation counts (distinct preceding tokens), except for n-grams that start a document.
        """
        keys, key_indices = self._distinct(size)
        if size == self._order:
            return _counts_with_candidacy(
                keys,
                np.bincount(np.delete(key_indices, self.starts), minlength=len(keys)),
            )
        _, ends, (count, *_) = self._elected(size + 1)
        is_doc_start = ends - np.repeat(self.starts, self.lengths + 1)[ends] < size
        statistics = np.zeros((len(_STATISTICS), len(keys)), np.int64)
        contexts = key_indices[ends - 1]
        np.add.at(statistics[0], key_indices[ends], np.where(is_doc_start, count, 1))
        for row, increment in zip(
            statistics[1:], (count, count == 1, count == 2, count > 2)
        ):
            np.add.at(row, contexts, increment.astype(np.int64))
        return _counts_with_candidacy(keys, *statistics)

    def model_rows(self) -> pa.Table:
        """Build the chunk's model rows: its partial empty-context statistics and the n-grams it owns."""
        (count, owns_word), (owns_shape,) = (
            self._totals(*request) for request in self._text.tallies().items()
        )
        in_vocabulary = count[owns_word > 0] >= _MIN_WORD_COUNT
        packed_ngrams = [None]
        count_histograms = [None]
        nulls = [None] * self._order
        for size in range(1, self._order + 1):
            keys, _, statistics = self._elected(size)
            packed_ngrams.append(pack([delta_encode(keys), *statistics]))
            count_histograms.append(
                np.bincount(
                    np.minimum(statistics[0], _CENSUS_SIZE - 1), minlength=_CENSUS_SIZE
                )
            )
        empty_context = np.concatenate(self.tally(0).counts[:-1])
        vocabulary = [
            np.count_nonzero(mask)
            for mask in (in_vocabulary, owns_shape, ~in_vocabulary)
        ]
        columns = [
            np.arange(len(packed_ngrams)),
            packed_ngrams,
            count_histograms,
            [empty_context, *nulls],
            [vocabulary, *nulls],
        ]
        return pa.table(columns, _MODEL.names)

    def _is_known(self) -> np.ndarray:
        return (
            self._totals(
                "words", _lookup_request(self._text.symbols[self._text.is_word], 2)
            )[0]
            >= _MIN_WORD_COUNT
        )

    def _distinct(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct n-gram hashes and the index of the n-gram ending at each token."""
        if size == 0:
            return np.zeros(1, np.uint64), np.zeros_like(self._symbol)
        if size == 1:
            return self._text.symbols, self._symbol
        return group_values(self._fingerprints(size))[:2]

    def _elected(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the n-grams this chunk owns, one end position for each, and their global statistics."""
        keys, key_indices = self._distinct(size)
        totals = self._totals(
            f"{size}-grams", _lookup_request(keys, _n_statistics(size, self._order) + 1)
        )
        owned = np.flatnonzero((totals[-1] > 0) & totals[:-1].any(axis=0))
        return (
            keys[owned],
            _representative_positions(key_indices, len(keys))[owned],
            totals[:-1].take(owned, axis=1),
        )


class _ScoringChunk(_ChunkTokens):
    """Scores one chunk, looking up its n-grams one size at a time."""

    def __init__(self, batch: pa.RecordBatch, lookup_results: Sequence[LookupResult]):
        super().__init__(batch)
        self._answers = lookup_results

    def question(self, size: int) -> np.ndarray:
        """Return lookup keys for n-grams of `size` that may be in the model. Unigrams identify in-vocabulary words."""
        if size == 1:
            return self._text.symbols
        keys = self._fingerprints(size, self._possible(size))
        keys.sort()
        return keys[np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))]

    def probabilities(
        self, discounts: np.ndarray, empty_context: Sequence[int], uniform_prob: float
    ) -> np.ndarray:
        """Return the probability of each token given its context."""
        probabilities = np.full(len(self._symbol), uniform_prob)
        statistics = np.array(empty_context)[:, None]
        context_indices, result = 0, None
        for size, discount in enumerate(discounts, 1):
            context_totals = statistics[1].take(context_indices)
            backoff_mass = sum(map(np.multiply, discount[1:], statistics[2:])).take(
                context_indices
            )
            statistics, key_indices = result = self._found(size, result)
            discounted = (
                statistics[0] - discount.take(statistics[0].clip(max=3).astype(np.intp))
            ).take(key_indices)
            backoff_mass *= probabilities
            discounted += backoff_mass
            np.divide(
                discounted, context_totals, out=probabilities, where=context_totals > 0
            )
            context_indices = self._before(key_indices)
        return probabilities

    def shares(self, rare_weight: float) -> np.ndarray:
        """Return each token's probability multiplier: `rare_weight` for rare or repeated words, otherwise 1."""
        return np.where(
            self._text.is_word | (self._text.symbols <= END), 1, rare_weight
        ).take(self._symbol)

    def _is_known(self) -> np.ndarray:
        return self._answers[0][0][self._text.is_word] > 0

    def _possible(
        self, size: int, lower_order_result: _Found | None = None
    ) -> np.ndarray:
        """Return the end positions of n-grams to look up, pruning longer ones with an unseen prefix or suffix.

        `lower_order_result` is the result of `_found(size - 1)`, if already computed.
        """
        if size <= _ALWAYS_ASKED:
            return np.arange(len(self._symbol))
        (count, context_totals, *_), key_indices = lower_order_result or self._found(
            size - 1
        )
        is_candidate = (count > 0).take(key_indices) & self._before(
            (context_totals > 0).take(key_indices)
        )
        is_candidate[self.starts] = True
        return np.flatnonzero(is_candidate)

    def _found(self, size: int, lower_order_result: _Found | None = None) -> _Found:
        """Return the statistics for the `question` keys, zero-padded for pruned n-grams, and each token's index."""
        if size == 1:
            return self._answers[0], self._symbol
        ends = self._possible(size, lower_order_result)
        key_indices = np.full(len(self._symbol), -1)
        key_indices[ends] = group_values(self._fingerprints(size, ends)).entry
        return [
            np.pad(statistic, (0, 1)) for statistic in self._answers[size - 1]
        ], key_indices

    def _before(self, values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[self.starts] = values[self.starts]
        return shifted


def _word_shapes(text: bytes, starts: np.ndarray, chosen: np.ndarray) -> bytes:
    """Return the `chosen` words' shapes, collapsing runs of capitals to `A`, other letters to `a` and digits to `9`."""
    buffers = [None, pa.py_buffer(np.append(starts, len(text))), pa.py_buffer(text)]
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).take(chosen)
    padded = b"".join([b" ", words.buffers()[2][: words.total_values_length]])
    char_classes = np.frombuffer(padded.translate(_CLASSES), np.uint8)
    current = char_classes[1:]
    previous = char_classes[:-1]
    continues_run = (current == previous) & (
        (current == ord("A")) | (current == ord("a")) | (current == ord("9"))
    )
    return current[np.flatnonzero(~continues_run)].tobytes()


def _find_repeat_runs(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of consecutively repeated words and their running repeat counts, capped at `_LONGEST_RUN`."""
    repeats = np.flatnonzero(words[1:] == words[:-1]) + 1
    first_repeat = np.maximum.accumulate(repeats * (np.diff(repeats, prepend=-1) > 1))
    return repeats, np.minimum(repeats - first_repeat + 1, _LONGEST_RUN)


def _estimate_discounts(histogram: list[int]) -> list[float]:
    """Estimate the discounts for counts 0, 1, 2 and 3+ from the numbers of n-grams with counts 1 to 4."""
    if all(histogram):
        ratio = histogram[0] / (histogram[0] + 2 * histogram[1])
        discounts = [
            count - (count + 1) * ratio * histogram[count] / histogram[count - 1]
            for count in (1, 2, 3)
        ]
        if min(discounts) > 0:
            return [0, *discounts]
    return [0, *_FALLBACK_DISCOUNTS]


def _n_statistics(size: int, order: int) -> int:
    """Return the number of statistics per n-gram. Highest-order n-grams are never contexts, so only have a count."""
    return len(_STATISTICS) if size < order else 1


def _statistics(row: dict) -> KeyCounts:
    """Decode a model row into n-gram keys and their statistics."""
    deltas, *statistics = unpack(row["numbers"])
    return KeyCounts(np.cumsum(deltas, dtype=np.uint64), None, statistics)


def _lookup_request(keys: np.ndarray, n_statistics: int) -> KeyCounts:
    """Build all-zero counts that look up the totals for `keys` without changing them."""
    return KeyCounts(keys, None, np.zeros((n_statistics, len(keys)), np.uint8))


def _counts_with_candidacy(keys: np.ndarray, *counts: np.ndarray) -> KeyCounts:
    """Return `counts` with an extra flag that marks the chunk as a candidate owner of each key."""
    return KeyCounts(keys, None, [*counts, np.ones(len(keys), np.uint8)])


def _representative_positions(key_indices: np.ndarray, n_keys: int) -> np.ndarray:
    """Return the position of one occurrence of each key."""
    positions = np.zeros(n_keys, np.int64)
    positions[key_indices] = np.arange(len(key_indices))
    return positions
