"""Exact top-k inner-product search over vectors bucketed by norm (LEMP; Teflioudi, Gemulla and Mykytiuk, 2015).

An inner product is the two norms times a cosine. Once a query's k-th best score is known, each bucket therefore has
a *local threshold*: the cosine its largest-norm vector would need to reach that score. Above 1 the bucket is skipped.
Close to 1 candidates are pruned using the query's largest coordinates, and below that they are pruned by norm only.
The remaining candidates are scored with exact integer inner products.

Spark sorts the candidates by norm into *stripes* of buckets and hash-partitions the queries into *blocks*. The
largest-norm bucket gives each query an initial score threshold, and a block is joined only to the stripes whose
maximum norm is large enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.llm.batches import deserialize, rebatch, iter_rows, serialize
from airshed.llm.storing import store, materialize_with_row_ids

_NUMBERS_PER_ROW = 1 << 20
_QUERIES_AT_ONCE = 512

# Start a new bucket once the norm has dropped by 10%, subject to a minimum bucket size.
_LENGTH_RATIO = 0.9
_SMALLEST_BUCKET = 32

_COORDINATES_FROM_COSINE = 0.8
_FOCUS_COORDINATES = 4

# Bounds are computed in floating point, so they are relaxed by a tolerance well above any rounding error.
_SLACK = 1e-6
_NO_SCORE, _MAX_SCORE = -(2**63), 2**63 - 1


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    scale: float = 256,
    bucket_size: int = 1024,
) -> DataFrame:
    """Return each query's top `k` candidates by inner product as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs have `vec_id` and `embedding`, whose components x are quantized to floor(`scale` * x). Ties go to the
    smaller id, and a query is never matched with its own id. Shorter vectors are zero-padded. A row is dropped if
    its id or vector is null, or if a component is null, non-finite or overflows 64 bits. Scores are clamped to the
    64-bit range. Duplicate rows are treated as separate queries and candidates, and other columns are ignored.
    """
    if k < 1 or bucket_size <= k:
        raise ValueError("k must be at least 1 and less than bucket_size")
    candidates = store(_quantize_embeddings(candidates, scale))
    queries = materialize_with_row_ids(_quantize_embeddings(queries, scale), "query")
    dim = (
        candidates.select("vector")
        .union(queries.select("vector"))
        .agg(F.max(F.size("vector")))
        .first()[0]
        or 1
    )
    batch_size = max(1, _NUMBERS_PER_ROW // dim)
    n_blocks = queries.count() // batch_size + 1
    norm_order = [F.desc("length"), F.asc("vec_id")]
    seed_candidates = (
        candidates.orderBy(*norm_order).limit(min(bucket_size, batch_size)).toArrow()
    )

    def make_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for stripe in rebatch(batches, batch_size):
            yield pa.record_batch(
                {
                    "longest": [stripe["length"][0].as_py()],
                    "candidates": [_serialize_table(stripe)],
                }
            )

    def make_block(block: pa.Table) -> pa.Table:
        query_vectors = Vectors.of(block, dim)
        min_scores = np.full(block.num_rows, _NO_SCORE)
        min_scores = search(
            query_vectors, min_scores, Vectors.of(seed_candidates, dim), k, bucket_size
        )[0][:, -1]
        min_norm = np.where(
            min_scores > 0, min_scores / np.maximum(query_vectors.lengths, 1), 0
        ).min() * (1 - _SLACK)
        serialized = _serialize_table(block.append_column("floor", [min_scores]))
        return pa.table(
            {"block": block["block"][:1], "needed": [min_norm], "queries": [serialized]}
        )

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in iter_rows(batches):
            block = pa.table(deserialize(tile["queries"]))
            stripe = pa.table(deserialize(tile["candidates"]))
            query_vectors = Vectors.of(block, dim)
            scores, ids = search(
                query_vectors,
                block["floor"].to_numpy(),
                Vectors.of(stripe, dim),
                k,
                bucket_size,
            )
            hits = query_idx, _ = np.nonzero(scores != _NO_SCORE)
            columns = [
                block["query"].to_numpy()[query_idx],
                query_vectors.ids[query_idx],
                ids[hits],
                scores[hits],
            ]
            yield pa.record_batch(columns, ["query", "query_id", "vec_id", "score"])

    sorted_df = candidates.repartitionByRange(*norm_order).sortWithinPartitions(
        *norm_order
    )
    stripes = materialize_with_row_ids(
        sorted_df.mapInArrow(make_stripes, "longest double, candidates binary"),
        "stripe",
    )
    grouped_queries = queries.withColumn(
        "block", F.pmod(F.xxhash64("query"), F.lit(n_blocks))
    ).groupBy("block")
    blocks = store(
        grouped_queries.applyInArrow(
            make_block, "block bigint, needed double, queries binary"
        )
    )
    tiles = (
        stripes.selectExpr(
            "stripe", "longest", f"explode(sequence(0L, {n_blocks - 1})) AS block"
        )
        .join(blocks.hint("merge"), "block")
        .filter("longest >= needed")
        .join(stripes.select("stripe", "candidates").hint("merge"), "stripe")
        .select("queries", "candidates")
    )
    rank_window = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return (
        tiles.mapInArrow(
            search_tiles, "query bigint, query_id bigint, vec_id bigint, score bigint"
        )
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _quantize_embeddings(df: DataFrame, scale: float) -> DataFrame:
    """Quantize embeddings and add norms. A null, non-finite or overflowing value nulls the norm and drops the row."""

    def quantize(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return (
        df.select(
            F.col("vec_id").cast("bigint"),
            F.transform("embedding", quantize).alias("vector"),
        )
        .withColumn(
            "length",
            F.expr("sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))"),
        )
        .dropna(subset=["vec_id", "length"])
    )


def _serialize_table(table: pa.Table) -> bytes:
    return serialize(table.combine_chunks().to_batches()[0])


class Vectors(NamedTuple):
    """Integer-valued vectors stored as the rows of a zero-padded matrix."""

    ids: np.ndarray
    lengths: np.ndarray
    matrix: np.ndarray

    @staticmethod
    def of(table: pa.Table, dim: int) -> Vectors:
        vectors = table["vector"].combine_chunks()
        matrix = np.zeros((table.num_rows, dim))
        matrix[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = (
            vectors.flatten().to_numpy()
        )
        return Vectors(table["vec_id"].to_numpy(), table["length"].to_numpy(), matrix)

    def take(self, chosen: slice | np.ndarray) -> Vectors:
        return Vectors(self.ids[chosen], self.lengths[chosen], self.matrix[chosen])

    def directions(self) -> np.ndarray:
        return self.matrix / np.maximum(self.lengths, 1)[:, None]


def search(
    queries: Vectors, min_scores: np.ndarray, stripe: Vectors, k: int, bucket_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top `k` scores and candidate ids in a stripe, excluding scores below its minimum."""
    scores = np.full((len(min_scores), k), _NO_SCORE)
    ids = np.zeros((len(min_scores), k), np.int64)
    for bucket in _bucket_by_norm(stripe, bucket_size):
        thresholds = np.maximum(min_scores, scores[:, -1])
        cosine = (
            thresholds / np.maximum(queries.lengths * bucket.lengths[0], _SLACK)
            - _SLACK
        )
        is_tight = cosine >= _COORDINATES_FROM_COSINE
        for prune, query_mask in (
            (_by_length, ~is_tight),
            (_by_coordinates, is_tight & (cosine <= 1)),
        ):
            query_idx = np.flatnonzero(query_mask)
            for start in range(0, len(query_idx), _QUERIES_AT_ONCE):
                indices = query_idx[start : start + _QUERIES_AT_ONCE]
                batch = queries.take(indices)
                hits = _verify_candidates(
                    batch,
                    bucket,
                    prune(batch, bucket, cosine[indices]),
                    thresholds[indices],
                    k,
                )
                scores[indices], ids[indices] = _merge_top_k(
                    scores[indices], ids[indices], *hits
                )
    return scores, ids


def _bucket_by_norm(stripe: Vectors, bucket_size: int) -> Iterator[Vectors]:
    start, negated_norms = 0, -stripe.lengths
    while start < len(negated_norms):
        n_similar = (
            np.searchsorted(
                negated_norms, _LENGTH_RATIO * negated_norms[start], side="right"
            )
            - start
        )
        size = min(max(n_similar, _SMALLEST_BUCKET), bucket_size)
        yield stripe.take(slice(start, start + size))
        start += size


def _by_length(queries: Vectors, bucket: Vectors, cosine: np.ndarray) -> np.ndarray:
    """Return a mask of the candidates whose norm is large enough to reach each query's threshold."""
    return bucket.lengths >= (cosine * bucket.lengths[0])[:, None]


def _by_coordinates(
    queries: Vectors, bucket: Vectors, cosine: np.ndarray
) -> np.ndarray:
    """Return a mask of the candidates that could reach `cosine`, based on each query's largest coordinates."""
    directions = queries.directions()
    focus = np.argsort(-np.abs(directions), axis=1)[:, :_FOCUS_COORDINATES]
    query_vals = np.take_along_axis(directions, focus, axis=1)[:, :, None]
    bucket_vals = bucket.directions().T[focus]
    query_residual, bucket_residual = (
        np.maximum(1 - (vals**2).sum(axis=1), 0) for vals in (query_vals, bucket_vals)
    )
    return (query_vals * bucket_vals).sum(axis=1) + np.sqrt(
        query_residual * bucket_residual
    ) >= cosine[:, None]


def _verify_candidates(
    queries: Vectors,
    bucket: Vectors,
    candidate_mask: np.ndarray,
    thresholds: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Score the unpruned candidates and return the query index, score and id of each potential top-k match."""
    needs_scoring = candidate_mask.any(axis=0)
    bucket = bucket.take(needs_scoring)
    scores = _exact_inner_products(queries, bucket)
    is_match = (
        candidate_mask[:, needs_scoring]
        & (scores >= thresholds[:, None])
        & (queries.ids[:, None] != bucket.ids)
    )
    over_k_idx = np.flatnonzero(is_match.sum(axis=1) > k)
    if len(over_k_idx):
        masked_scores = np.where(is_match[over_k_idx], scores[over_k_idx], _NO_SCORE)
        is_match[over_k_idx] = (
            masked_scores >= np.partition(masked_scores, -k, axis=1)[:, [-k]]
        )
    query_idx, candidate_idx = np.nonzero(is_match)
    return query_idx, scores[query_idx, candidate_idx], bucket.ids[candidate_idx]


def _exact_inner_products(queries: Vectors, candidates: Vectors) -> np.ndarray:
    """Compute exact inner products. Doubles are exact only below 2^53, so large norms fall back to Python integers."""
    if queries.lengths.max() * candidates.lengths.max(initial=0) < 2.0**52:
        return (queries.matrix @ candidates.matrix.T).astype(np.int64)
    left, right = (
        vectors.matrix.astype(np.int64).astype(object)
        for vectors in (queries, candidates)
    )
    return (left @ right.T).clip(-_MAX_SCORE, _MAX_SCORE).astype(np.int64)


def _merge_top_k(
    scores: np.ndarray,
    ids: np.ndarray,
    query_idx: np.ndarray,
    new_scores: np.ndarray,
    new_ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge new results into each query's current top k."""
    n, k = scores.shape
    query_idx = np.append(np.repeat(np.arange(n), k), query_idx)
    scores = np.append(scores, new_scores)
    ids = np.append(ids, new_ids)
    order = np.lexsort((ids, ~scores, query_idx))
    top_k_idx = order[
        np.searchsorted(query_idx[order], np.arange(n))[:, None] + np.arange(k)
    ]
    return scores[top_k_idx], ids[top_k_idx]
