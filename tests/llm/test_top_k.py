import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from airshed.llm import queries, top_k
from tests.llm.made_up import write_corpus


def compute_reference_top_k(rows, is_query, k=5):
    valid_vectors = []
    for row in rows:
        values = row["embedding"]
        if (
            row["vec_id"] is not None
            and values is not None
            and all(x is not None and abs(x) < 2**55 for x in values)
        ):
            valid_vectors.append(
                (
                    row["vec_id"],
                    [math.floor(256 * float(np.float32(x))) for x in values],
                )
            )
    neighbors = []
    for query_id, query in (entry for entry in valid_vectors if is_query(entry[0])):
        candidates = (
            (vec_id, vector) for vec_id, vector in valid_vectors if vec_id != query_id
        )
        scores = (
            (-min(sum(a * b for a, b in zip(query, vector)), 2**63 - 1), vec_id)
            for vec_id, vector in candidates
        )
        neighbors += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(neighbors)


def make_embedding_rows(vectors):
    return [
        {"vec_id": vec_id, "embedding": list(vector)}
        for vec_id, vector in enumerate(vectors)
    ]


def test_query_matches_brute_force(spark, large_tables):
    rows = pq.read_table(f"{large_tables}/embeddings.parquet").to_pylist()
    expected = compute_reference_top_k(rows, lambda vec_id: vec_id % 50 == 0)
    assert (
        sorted(map(tuple, queries.nearest_embeddings(spark, large_tables).collect()))
        == expected
    )


def test_handles_edge_case_vectors_ties_and_duplicate_rows(spark, tmp_path):
    vectors = {
        **{
            0: [1, 0],
            50: [0, 0],
            100: [],
            -50: [-1, -1, 5],
            150: None,
            200: [1, None],
            250: [math.nan, 1],
        },
        **{
            300: [3e6, 3e6 + 0.25],
            1: [math.inf, 1],
            2: [1e30, 1],
            3: [3e6 + 0.25, 3e6],
            4: [-0.001],
            None: [9, 9],
        },
        **{5: [1e10, 0.5], 6: [-1e15, 0]},
        **dict.fromkeys(range(10, 20), [0.5, 0.5]),
    }
    rows = [
        {"vec_id": vec_id, "embedding": vector} for vec_id, vector in vectors.items()
    ]
    rows += [rows[0], rows[-10]]
    neighbors = queries.nearest_embeddings(
        spark, write_corpus(tmp_path, embeddings=rows)
    ).collect()
    assert sorted(map(tuple, neighbors)) == compute_reference_top_k(
        rows, lambda vec_id: vec_id % 50 == 0
    )


def test_returns_all_candidates_when_fewer_than_k_and_ignores_extra_columns(
    spark, tmp_path
):
    vectors_df = queries.read(
        spark,
        write_corpus(tmp_path, embeddings=make_embedding_rows([[1], [-1], [-2]])),
        "embeddings",
    )
    vectors_df = vectors_df.withColumns(
        dict.fromkeys(
            ("vector", "length", "query", "block", "score", "rank"), F.lit("x")
        )
    )
    neighbors = top_k.top_inner_products(
        vectors_df.filter("vec_id = 0"), vectors_df
    ).collect()
    assert sorted(neighbors) == [(0, 1, 1, -65536), (0, 2, 2, -131072)]


@pytest.mark.parametrize("spread", [0, 1.5])
def test_pruning_is_lossless_across_stripes_and_blocks(
    spark, tmp_path, monkeypatch, spread
):
    monkeypatch.setattr(top_k, "_NUMBERS_PER_ROW", 6 * 70)
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(900, 6)) ** 3
    vectors *= rng.lognormal(0, spread, (900, 1)) / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    vectors[::3] = vectors[0]
    rows = make_embedding_rows(vectors)
    vectors_df = queries.read(
        spark, write_corpus(tmp_path, embeddings=rows), "embeddings"
    )
    neighbors = top_k.top_inner_products(
        vectors_df.filter("vec_id % 5 = 0"), vectors_df, k=3, bucket_size=40
    ).collect()
    assert sorted(map(tuple, neighbors)) == compute_reference_top_k(
        rows, lambda vec_id: vec_id % 5 == 0, k=3
    )


def test_both_pruning_strategies_run_and_skip_most_inner_products(monkeypatch):
    rng = np.random.default_rng(1)
    matrix = np.floor(
        256 * rng.normal(size=(5000, 6)) * rng.lognormal(0, 0.3, (5000, 1))
    )
    matrix = matrix[np.argsort(-np.linalg.norm(matrix, axis=1))]
    vectors = top_k.Vectors(np.arange(5000), np.linalg.norm(matrix, axis=1), matrix)
    candidate_counts = {}

    def make_spy(prune):
        def spy(*args):
            candidate_mask = prune(*args)
            candidate_counts[prune] = (
                candidate_counts.get(prune, 0) + candidate_mask.sum()
            )
            return candidate_mask

        return spy

    for name in ("_by_length", "_by_coordinates"):
        monkeypatch.setattr(top_k, name, make_spy(getattr(top_k, name)))
    top_k.search(
        vectors.take(slice(0, 5000, 50)), np.zeros(100, np.int64), vectors, 5, 64
    )
    assert (
        len(candidate_counts) == 2
        and sum(candidate_counts.values()) < 0.05 * 100 * 5000
    )
