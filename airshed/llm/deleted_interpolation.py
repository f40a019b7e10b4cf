"""Document scoring with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of the uniform distribution and the maximum-likelihood estimates of every order.
The weights depend on the token's *bucket*: the length of the longest context seen in training and the log2 bin of
that context's frequency. They are fitted by expectation-maximisation on leave-one-out counts. Each training document
is removed from the counts in turn and predicted from the rest, so all of them contribute to both counts and weights.

Words are keyed by 64-bit fingerprints. Longer n-grams use 48-bit keys within their shard, so about one in a
hundred million collides with another and shares its count.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airshed.functions.mixing import combine_hashes
from airshed.llm.batches import get_text_bytes
from airshed.llm.count_join import (
    ChunkedDocuments,
    SizingConfig,
    KeyCounts,
    TotalsFunction,
)
from airshed.llm.hashing import group_values, word_count, word_hashes
from airshed.llm.storing import store

MAX_ORDER = 5

_SCORE_SCHEMA = "n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
_START, _END = 1, 2
_NGRAM_KEY_BITS = 48
_FREQUENCY_LEVELS = 64

# Held-out tokens are binned into cells, keyed by bucket plus seven bits per order for the estimate in half-log2 steps.
_CELL_BITS = 7
_STEPS_PER_OCTAVE = 2

_MAX_ITERATIONS = 500
_TOLERANCE = 1e-7


def score_documents(
    docs_df: DataFrame,
    held_out: Column,
    order: int = 3,
    sizing: SizingConfig = SizingConfig(),
) -> DataFrame:
    """Score every document with an n-gram model of the given `order`, trained on the rows that are not `held_out`.

    Tokens are the ASCII-lowercased words plus an end-of-document token. Each output row has `doc_id`, `held_out`,
    `n_tokens`, `n_known` (tokens seen in training), `train_tokens` (total training tokens), and two log10 probabilities
    of the full text: `base_score` from add-one smoothed unigrams and `score` from the interpolated model.

    Null or empty text yields only the end token. A null `held_out` is treated as true. IDs may be null, duplicate
    rows are each counted and scored, and other columns are ignored. With no training data, every token maps to the
    single unknown token and both scores are 0.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 1 and {MAX_ORDER}")
    docs_df = docs_df.select(
        "doc_id", F.coalesce(held_out, F.lit(True)).alias("held_out"), "text"
    )
    chunks = ChunkedDocuments(
        docs_df,
        lambda batch: (batch, word_count(get_text_bytes(batch)) + batch.num_rows),
        sizing,
    )
    chunks.add_up(lambda batch, _: _ChunkTokens(batch, order).tallies)
    stats_df = store(
        chunks.map(
            lambda batch, get_totals: _leave_one_out_statistics(
                _ChunkTokens(batch, order), get_totals
            ),
            "tokens bigint, types double, cells array<bigint>, counts array<bigint>",
        )
    )
    train_tokens, vocab_size = stats_df.selectExpr(
        "zeroifnull(sum(tokens))", "round(zeroifnull(sum(types)))"
    ).first()
    weights = _fit_interpolation_weights(stats_df, order, 1 / (vocab_size + 1))

    def score_batch(batch: pa.RecordBatch, get_totals: TotalsFunction) -> pa.Table:
        tokens = _ChunkTokens(batch, order)
        counts, n_tokens, n_docs = tokens.corpus_counts(get_totals)
        buckets, estimates = tokens.estimates(counts, n_tokens, n_docs)
        mixture = weights[buckets, 0] / (vocab_size + 1)
        for n, estimate in enumerate(estimates, 1):
            mixture += weights[buckets, n] * estimate
        columns = {
            "doc_id": batch["doc_id"],
            "held_out": batch["held_out"],
            "n_tokens": tokens.lengths,
            "n_known": np.add.reduceat(counts[0] > 0, tokens.starts, dtype=np.int64),
            "train_tokens": np.full(batch.num_rows, train_tokens),
            "base_score": np.add.reduceat(
                np.log10((counts[0] + 1) / (train_tokens + vocab_size + 1)),
                tokens.starts,
            ),
            "score": np.add.reduceat(np.log10(mixture), tokens.starts),
        }
        return pa.table(columns)

    return chunks.map(
        score_batch,
        StructType(
            docs_df.drop("text").schema.fields
            + StructType.fromDDL(_SCORE_SCHEMA).fields
        ),
    )


class _ChunkTokens:
    """A chunk's tokens and the n-gram of each order ending at each token."""

    def __init__(self, batch: pa.RecordBatch, order: int):
        words, offsets = word_hashes(
            [text.lower() for text in get_text_bytes(batch).to_pylist()]
        )
        tokens = np.insert(words, offsets[1:], _END)
        self.starts = offsets[:-1] + np.arange(batch.num_rows)
        self.lengths = np.diff(offsets) + 1
        is_training_doc = ~batch["held_out"].to_numpy(zero_copy_only=False)
        self.in_training = np.repeat(is_training_doc, self.lengths)

        constant_key = np.zeros(1, np.uint64)
        sizes = [
            self.in_training.sum(keepdims=True),
            is_training_doc.sum(keepdims=True),
        ]
        self.tallies = {"sizes": KeyCounts(constant_key, constant_key, sizes)}
        self._groups = {}
        ngrams = tokens
        for n in range(1, order + 1):
            if n > 1:
                ngrams = combine_hashes(self._before(ngrams, _START), tokens)
            keys, key_indices, _ = self._groups[f"{n}-grams"] = group_values(ngrams)
            counts = np.bincount(key_indices[self.in_training], minlength=len(keys))
            self.tallies[f"{n}-grams"] = KeyCounts(
                keys, keys, [counts], _NGRAM_KEY_BITS if n > 1 else 64
            )

    def corpus_counts(
        self, get_totals: TotalsFunction
    ) -> tuple[list[np.ndarray], int, int]:
        """Return the training count of each token's n-gram by order, and the total training tokens and documents."""
        counts = [
            get_totals(topic, self.tallies[topic])[0][groups.entry]
            for topic, groups in self._groups.items()
        ]
        n_tokens, n_docs = get_totals("sizes", self.tallies["sizes"])[:, 0]
        return counts, n_tokens, n_docs

    def own_counts(self) -> Iterator[np.ndarray]:
        """Yield the within-document count of each token's n-gram, one array per order."""
        doc_keys = np.repeat(np.arange(len(self.lengths)) << 32, self.lengths)
        for _, key_indices, sort_indices in self._groups.values():
            run_lengths = np.diff(
                np.flatnonzero(
                    np.diff(
                        (doc_keys | key_indices)[sort_indices], prepend=-1, append=-1
                    )
                    != 0
                )
            )
            counts = np.empty_like(key_indices)
            counts[sort_indices] = np.repeat(run_lengths, run_lengths)
            yield counts

    def estimates(
        self, counts: list[np.ndarray], n_tokens: int | np.ndarray, n_docs: int
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each token's bucket and its maximum-likelihood estimate for each order.

        Every word is followed by a token, so a context's count equals that of the (n-1)-gram ending one token earlier.
        """
        context_counts = [
            np.broadcast_to(n_tokens, counts[0].shape),
            *(self._before(count, n_docs) for count in counts[:-1]),
        ]
        buckets = np.zeros(len(counts[0]), np.int64)
        for n, context_count in enumerate(context_counts, 1):
            buckets = np.where(
                context_count > 0,
                n * _FREQUENCY_LEVELS + np.frexp(context_count)[1],
                buckets,
            )
        return buckets, [
            np.minimum(count, context_count) / np.maximum(context_count, 1)
            for count, context_count in zip(counts, context_counts)
        ]

    def _before(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[self.starts] = fill_value
        return shifted


def _leave_one_out_statistics(
    tokens: _ChunkTokens, get_totals: TotalsFunction
) -> pa.Table:
    """Bin a chunk's training tokens by leave-one-document-out estimates and compute its share of the vocabulary size."""
    counts, n_tokens, n_docs = tokens.corpus_counts(get_totals)
    leave_one_out_counts = [
        count - in_doc_count for count, in_doc_count in zip(counts, tokens.own_counts())
    ]
    cell_ids, estimates = tokens.estimates(
        leave_one_out_counts,
        n_tokens - np.repeat(tokens.lengths, tokens.lengths),
        n_docs - 1,
    )
    cell_ids = cell_ids[tokens.in_training]
    for estimate in estimates:
        estimate = estimate[tokens.in_training]
        quantized = 1 + np.rint(
            -_STEPS_PER_OCTAVE * np.log2(np.where(estimate > 0, estimate, 1))
        ).astype(np.int64)
        cell_ids = cell_ids << _CELL_BITS | np.where(estimate > 0, quantized, 0)
    cells, cell_counts = np.unique(cell_ids, return_counts=True)
    vocab_share = (1 / counts[0][tokens.in_training]).sum()
    return pa.table(
        {
            "tokens": [len(cell_ids)],
            "types": [vocab_share],
            "cells": [cells],
            "counts": [cell_counts],
        }
    )


def _fit_interpolation_weights(
    stats_df: DataFrame, order: int, uniform_prob: float
) -> np.ndarray:
    """Fit one row of weights per bucket, with the uniform component first. Empty buckets keep equal weights."""
    max_order = np.arange((order + 1) * _FREQUENCY_LEVELS)[:, None] // _FREQUENCY_LEVELS
    equal_weights = (np.arange(order + 1) <= max_order) / (max_order + 1)

    def fit_bucket(cells: pa.Table) -> pa.Table:
        cells = cells.sort_by("cell")
        bucket = cells["bucket"][0].as_py()
        quantized = (
            cells["cell"].to_numpy()[:, None] >> _CELL_BITS * np.arange(order)[::-1]
            & (1 << _CELL_BITS) - 1
        )
        estimates = np.insert(
            np.where(quantized > 0, 2 ** ((1 - quantized) / _STEPS_PER_OCTAVE), 0),
            0,
            uniform_prob,
            axis=1,
        )
        fitted_weights = fit_mixture(
            estimates, cells["tokens"].to_numpy(), equal_weights[bucket]
        )
        return pa.table({"bucket": [bucket], "weights": [fitted_weights]})

    weights_df = (
        stats_df.selectExpr("inline(arrays_zip(cells, counts)) AS (cell, tokens)")
        .groupBy("cell")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("bucket", F.shiftright("cell", _CELL_BITS * order))
        .groupBy("bucket")
        .applyInArrow(fit_bucket, "bucket bigint, weights array<double>")
    )
    weights = equal_weights.copy()
    for bucket, fitted_weights in weights_df.collect():
        weights[bucket] = fitted_weights
    return weights


def fit_mixture(
    estimates: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit mixture weights for the columns of `estimates` by expectation-maximisation, weighting rows by `counts`.

    The `prior` weights act as one pseudo-observation, so no usable component's weight collapses to zero.
    """
    weights = prior
    for _ in range(_MAX_ITERATIONS):
        expected_counts = (
            weights * ((counts / (estimates @ weights)) @ estimates) + prior
        )
        weights, prev_weights = expected_counts / expected_counts.sum(), weights
        if np.abs(weights - prev_weights).max() < _TOLERANCE:
            break
    return weights
