import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from airshed.llm import queries
from airshed.llm.count_join import SizingConfig
from airshed.llm.deleted_interpolation import fit_mixture, score_documents
from tests.llm.made_up import create_documents_df, lower_ascii, split_words

END, START = 0, 1


def tokenize(text):
    return [*split_words(lower_ascii(text)), END]


def is_held_out(row):
    return (
        row["doc_id"] is not None and zlib.crc32(str(row["doc_id"]).encode()) % 7 == 2
    )


def extract_ngrams(tokens):
    """Return each token's (context, token) pairs for context lengths 0, 1 and 2."""
    padded = [START, START, *tokens]
    return [
        [(tuple(padded[i + 2 - size : i + 2]), token) for size in range(3)]
        for i, token in enumerate(tokens)
    ]


def count_ngrams(documents):
    pairs = [
        pair
        for tokens in documents
        for ngrams in extract_ngrams(tokens)
        for pair in ngrams
    ]
    return Counter(pairs) + Counter((context,) for context, _ in pairs)


def estimates(ngrams, counts, deleted_counts, uniform_prob):
    bucket, probs = (0, 0), [uniform_prob]
    for order, (context, token) in enumerate(ngrams, 1):
        total = counts[(context,)] - deleted_counts[(context,)]
        bucket = (order, total.bit_length()) if total else bucket
        probs.append(
            (counts[context, token] - deleted_counts[context, token]) / total
            if total
            else 0
        )
    return bucket, probs


def compute_reference_scores(rows):
    train_docs = [tokenize(row["text"]) for row in rows if not is_held_out(row)]
    counts = count_ngrams(train_docs)
    unigrams = Counter(token for tokens in train_docs for token in tokens)
    uniform_prob = 1 / (len(unigrams) + 1)
    histograms = defaultdict(Counter)
    for tokens in train_docs:
        doc_counts = count_ngrams([tokens])
        for ngrams in extract_ngrams(tokens):
            bucket, (_, *probs) = estimates(ngrams, counts, doc_counts, uniform_prob)
            histograms[bucket][
                uniform_prob, *(p and 2 ** (round(2 * math.log2(p)) / 2) for p in probs)
            ] += 1

    def get_uniform_weights(bucket):
        return (np.arange(4) <= bucket[0]) / (bucket[0] + 1)

    weights = {
        bucket: fit_mixture(
            np.array(list(histogram)),
            np.array(list(histogram.values())),
            get_uniform_weights(bucket),
        )
        for bucket, histogram in histograms.items()
    }
    total = unigrams.total()
    for row in rows:
        tokens = tokenize(row["text"])
        token_estimates = (
            estimates(ngrams, counts, Counter(), uniform_prob)
            for ngrams in extract_ngrams(tokens)
        )
        yield (
            (
                row["doc_id"],
                is_held_out(row),
                len(tokens),
                sum(token in unigrams for token in tokens),
                total,
            ),
            sum(
                math.log10((unigrams[token] + 1) / (total + len(unigrams) + 1))
                for token in tokens
            ),
            sum(
                math.log10(weights.get(bucket, get_uniform_weights(bucket)) @ probs)
                for bucket, probs in token_estimates
            ),
        )


def test_query_matches_brute_force_reference(spark, awkward, awkward_corpus):
    expected = sorted(compute_reference_scores(awkward), key=lambda row: repr(row[0]))
    actual = sorted(
        queries.language_model_scores(spark, awkward_corpus).collect(),
        key=lambda row: repr(row[:5]),
    )
    for row, (exact_values, *scores) in zip(actual, expected, strict=True):
        assert row[:5] == exact_values
        assert row[5:] == pytest.approx(scores, rel=1e-6)


def test_model_beats_add_one_unigram_baseline_on_held_out_text_regardless_of_sharding(
    spark, medium_tables
):
    docs = queries.read(spark, medium_tables)
    held_out = F.expr("doc_id % 7 = 2")
    default_scores = (
        score_documents(docs, held_out).toArrow().sort_by("doc_id").to_pandas()
    )
    sharded_config = SizingConfig(chunk_bytes=100_000, shard_keys=20_000, fan_out=5)
    sharded_scores = (
        score_documents(docs, held_out, sizing=sharded_config)
        .toArrow()
        .sort_by("doc_id")
        .to_pandas()
    )
    assert list(sharded_scores.score) == pytest.approx(
        list(default_scores.score), rel=1e-12
    )
    assert (
        default_scores.score[default_scores.held_out].sum()
        > 0.95 * default_scores.base_score[default_scores.held_out].sum()
    )


def test_text_probabilities_sum_to_one(spark):
    rng = random.Random(3)
    train_texts = [
        " ".join(rng.choices("ab", k=rng.choice((0, 0, 0, 0, 1, 2))))
        for _ in range(200)
    ]
    texts = frontier = [""]
    for _ in range(8):
        frontier = [
            f"{text} {word}" for text in frontier for word in ("a", "b", "unknown")
        ]
        texts = texts + frontier
    scored = score_documents(
        create_documents_df(spark, train_texts + texts),
        F.col("doc_id") >= len(train_texts),
    )
    assert (
        0.999 < scored.where("held_out").agg(F.sum(F.pow(10, "score"))).first()[0] <= 1
    )


def test_expectation_maximization_recovers_mixture_weights():
    components = np.array([[0.7, 0.1], [0.2, 0.3], [0.1, 0.6]])
    observed = 1e6 * components @ [0.25, 0.75]
    assert fit_mixture(components, observed, np.array([0.5, 0.5])) == pytest.approx(
        [0.25, 0.75], abs=1e-4
    )


def test_scores_are_zero_without_training_data(cluttered):
    scored = score_documents(cluttered, F.lit(None).cast("boolean"))
    assert set(scored.drop("doc_id", "n_tokens").collect()) == {(True, 0, 0, 0.0, 0.0)}
