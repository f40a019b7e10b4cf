import math
import random
import re
import string
from collections import Counter, defaultdict
from itertools import groupby, product

import pyarrow.parquet as pq
import pytest

from airshed.llm import kneser_ney, queries
from airshed.llm.count_join import SizingConfig
from airshed.llm.kneser_ney import END, START, KneserNey
from airshed.llm.quality_classifier import (
    classify,
    filter_accepted,
    filter_trusted_documents,
)
from airshed.sources.folders import HadoopPath
from airshed.sources.workspace import scratch_in
from tests.llm.made_up import (
    document,
    frame,
    create_documents_df,
    to_sorted_tuples,
    generate_prose,
    split_words,
)


def build_reference_model(documents, vocab_size):
    """Return a function computing P(token | context) under an interpolated modified Kneser-Ney trigram model."""
    padded = [[START, START, *tokens] for tokens in documents]
    counts = {
        3: Counter(
            ngram for tokens in padded for ngram in zip(tokens, tokens[1:], tokens[2:])
        )
    }
    for order in (2, 1):
        counts[order] = Counter()
        for ngram, count in counts[order + 1].items():
            counts[order][ngram[1:]] += count if ngram[1] == START else 1
    counts_by_context = defaultdict(dict)
    discounts = {}
    for order, ngram_counts in counts.items():
        n = Counter(ngram_counts.values())
        ratio = n[1] / (n[1] + 2 * n[2] or 1)
        estimated = [
            c - (c + 1) * ratio * n[c + 1] / n[c] if n[c] and n[4] else 0
            for c in (1, 2, 3)
        ]
        discounts[order] = [0, *(estimated if min(estimated) > 0 else (0.5, 1, 1.5))]
        for ngram, count in ngram_counts.items():
            counts_by_context[ngram[:-1]][ngram[-1]] = count

    def probability(context, token):
        backoff_prob = probability(context[1:], token) if context else 1 / vocab_size
        seen = counts_by_context[context]
        discount = discounts[len(context) + 1]
        count, backoff_mass = seen.get(token, 0), sum(
            discount[min(count, 3)] for count in seen.values()
        )
        return (
            (count - discount[min(count, 3)] + backoff_mass * backoff_prob)
            / sum(seen.values())
            if seen
            else backoff_prob
        )

    return probability


def shape_of(word):
    shape = re.sub(rb"[\xe2\xef\xf0]", b"^", word.encode())
    for pattern, replacement in (
        (rb"[a-z\x80-\xff]+", b"a"),
        (rb"[A-Z]+", b"A"),
        (rb"[0-9]+", b"9"),
    ):
        shape = re.sub(pattern, replacement, shape)
    return shape


def test_perplexities_match_reference_model_across_chunks_and_shards(spark, awkward):
    train_texts = [row["text"] for row in awkward[:100]]
    eval_texts = [
        row["text"] for row in awkward[90:] if len(row["text"] or "") < 50_000
    ]
    sizing = SizingConfig(3000, 1000, fan_out=8)
    model = KneserNey.train(create_documents_df(spark, train_texts), sizing=sizing)
    assert model.discounts[2][1] != 0.5

    word_counts = Counter(word for text in train_texts for word in split_words(text))
    vocab = {END, *(word for word in word_counts if word_counts[word] >= 3)}
    shapes = set(map(shape_of, word_counts))
    all_tokens = [*vocab, *shapes, None, *(("run", length) for length in range(1, 7))]

    def tokenize(text):
        for word, run in groupby(split_words(text)):
            yield (
                word
                if word in vocab
                else shape_of(word) if shape_of(word) in shapes else None
            )
            yield from (("run", min(length, 6)) for length in range(1, len(list(run))))
        yield END

    probability = build_reference_model(map(tokenize, train_texts), len(all_tokens))
    for context in ((START, START), (START, "An"), ("ta", END)):
        assert sum(
            probability(context, token) for token in all_tokens
        ) == pytest.approx(1)

    rare_word_prob = 1 / (len(word_counts.keys() - vocab) + 1)
    scored_rows = sorted(
        model.perplexities(create_documents_df(spark, eval_texts), sizing).collect()
    )
    for row, text in zip(scored_rows, eval_texts, strict=True):
        padded = [START, START, *tokenize(text)]
        emission_probs = [
            1 if token in vocab else rare_word_prob for token in padded[2:]
        ]
        log_probs = [
            math.log(probability((*padded[i : i + 2],), padded[i + 2]) * p)
            for i, p in enumerate(emission_probs)
        ]
        assert row.n_tokens == len(split_words(text)) + 1
        assert row.perplexity == pytest.approx(math.exp(-sum(log_probs) / row.n_tokens))


def test_batched_scoring_matches_unbatched_and_cleans_up_intermediate_files(
    spark, tmp_path
):
    rng = random.Random(5)
    docs_df = frame(
        spark, [document(n, generate_prose(rng, 50)) for n in range(40)]
    ).coalesce(2)
    with scratch_in(HadoopPath(spark, str(tmp_path))):
        batched_df = classify(
            docs_df, docs_df, sizing=SizingConfig(2000, waves=2, least_wave_positions=1)
        )
    assert sorted(batched_df.collect()) == sorted(classify(docs_df, docs_df).collect())
    stored_columns = {
        name
        for path in tmp_path.rglob("part-*.parquet")
        for name in pq.read_schema(path).names
    }
    assert "perplexity" in stored_columns and not stored_columns & {
        "chunk",
        "word",
        "token_2",
    }


def test_large_vocabulary_retains_less_frequent_words_and_shapes(spark):
    # Synthetic data: a majority and a minority language, punctuation runs, and junk with the minority's word shape.
    majority_text = " ".join(map("".join, product(string.ascii_lowercase, repeat=3)))
    punctuation = " ".join(map("".join, product("!?,;:.", repeat=4)))
    minority_text = "zyqo xewu kijy vvzy"
    junk_text = "hgfd plmk wrtz bnvc"
    model = KneserNey.train(
        create_documents_df(
            spark, [majority_text, punctuation] * 4 + [minority_text] * 3 + ["(rare)"]
        )
    )
    scored_df = model.perplexities(
        create_documents_df(spark, [minority_text, junk_text, "(new)", "[new]"])
    )
    known_words, unknown_words, known_shape, unknown_shape = (
        row.perplexity for row in sorted(scored_df.collect())
    )
    assert known_words < unknown_words / 10
    assert known_shape < unknown_shape / 10


def test_accuracy_on_held_out_labels(spark, large_tables):
    docs_df = queries.read(spark, large_tables)
    labels_df = queries.read(spark, large_tables, "labels")
    predictions_df = classify(
        docs_df, filter_trusted_documents(docs_df, labels_df.where("doc_id % 2 = 0"))
    )
    holdout_pdf = (
        predictions_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id")
        .toArrow()
        .to_pandas()
    )
    assert holdout_pdf.kept[holdout_pdf.quality == 1].mean() > 0.99
    assert (
        holdout_pdf.kept[
            (holdout_pdf.quality == 0) & (holdout_pdf.n_tokens > 20)
        ].mean()
        < 0.03
    )


def test_per_language_thresholds_filter_low_quality_documents(spark):
    rng = random.Random(8)
    foreign_syllables = ("zy", "qo", "xe", "wu", "ki", "jy", "vv")
    clean_docs = [document(n, generate_prose(rng, 200)) for n in range(150)]
    unseen_lang_docs = [
        document(1000 + n, generate_prose(rng, 200, foreign_syllables), None)
        for n in range(20)
    ]
    # Synthetic junk: a repeated word, all-caps spam, and foreign text mislabeled as the trusted language.
    junk_docs = [
        document(None, "ta " * 200),
        document(1, "BUY!! NOW!! " * 99),
        document(2001, generate_prose(rng, 200, foreign_syllables)),
    ]
    docs_df = frame(
        spark, clean_docs + unseen_lang_docs + junk_docs * 2 + clean_docs[:1]
    )
    accepted_df = filter_accepted(docs_df, classify(docs_df, frame(spark, clean_docs)))
    assert to_sorted_tuples(accepted_df.collect()) == to_sorted_tuples(
        row.values() for row in clean_docs + unseen_lang_docs + clean_docs[:1]
    )


def test_threshold_equals_trusted_quantile_unless_sample_is_too_small(spark):
    rng = random.Random(3)
    clean_docs = [document(n, generate_prose(rng, 200)) for n in range(1000)]
    low_resource_docs = [
        document(1000 + n, generate_prose(rng, 200), "fr") for n in range(60)
    ]
    # Synthetic junk with only moderately high perplexity: prose that switches language near the end.
    junk_doc = document(
        2000,
        f"{generate_prose(rng, 155)} {generate_prose(rng, 45, ('zy', 'qo', 'xe', 'wu', 'ki', 'jy', 'vv'))}",
    )
    predictions_df = classify(
        frame(spark, [*clean_docs, *low_resource_docs, junk_doc]),
        frame(spark, clean_docs + low_resource_docs[:10]),
    )
    *clean_rows, junk_row = sorted(predictions_df.collect())
    assert not junk_row.kept and junk_row.perplexity < 3 * junk_row.threshold
    assert 990 < sum(row.kept for row in clean_rows[:1000]) < 1000
    assert all(row.kept for row in clean_rows[1000:])


def test_classifies_every_edge_case_row(spark, awkward, awkward_corpus):
    predictions = queries.perplexity_verdicts(spark, awkward_corpus).collect()
    expected = (
        (row["doc_id"], row["lang"], len(split_words(row["text"])) + 1)
        for row in awkward
    )
    assert to_sorted_tuples(row[:3] for row in predictions) == to_sorted_tuples(
        expected
    )
    assert all(
        1 <= row.perplexity < math.inf and row.kept == (row.perplexity <= row.threshold)
        for row in predictions
    )


def test_only_documents_without_a_bad_label_are_trusted(spark):
    labels = [
        (0, 1, 0),
        (0, 1, 0),
        (1, 1, 1),
        (2, 0, 0),
        (3, 1, 0),
        (3, 0, 0),
        (4, None, 0),
        (5, 1, None),
    ]
    labels = spark.createDataFrame(
        [*labels, (None, 1, 0)], "doc_id bigint, quality int, toxic int"
    )
    assert sorted(
        row.doc_id
        for row in filter_trusted_documents(
            create_documents_df(spark, "abcdefg"), labels
        ).collect()
    ) == [0, 5]


def test_empty_trusted_set_preserves_all_rows_and_columns(cluttered):
    accepted_df = filter_accepted(cluttered, classify(cluttered, cluttered.limit(0)))
    assert to_sorted_tuples(accepted_df.collect()) == to_sorted_tuples(
        cluttered.collect()
    )


def test_training_persists_only_packed_model_with_unique_ngrams(spark, tmp_path):
    # Synthetic data: a sequence of 5,000 numbered words, in three chunks.
    docs_df = create_documents_df(
        spark, [" ".join(f"w{i}" for i in range(5000))] * 3
    ).coalesce(1)
    with scratch_in(HadoopPath(spark, str(tmp_path))):
        model = KneserNey.train(docs_df, sizing=SizingConfig(20_000))
    assert (
        sum(
            pq.read_metadata(path).num_rows for path in tmp_path.rglob("part-*.parquet")
        )
        == 3 * 4
    )
    assert (
        model.vocabulary.n_words,
        model.vocabulary.n_shapes,
        model.vocabulary.rare_words,
    ) == (5000, 1, 0)
    assert model.n_ngrams == 3 * 5001 + 2


@pytest.mark.parametrize("fan_out", [512, 3])
def test_model_is_read_once_across_batches(spark, monkeypatch, fan_out):
    rng = random.Random(6)
    docs_df = create_documents_df(spark, [generate_prose(rng, 50) for _ in range(30)])
    model = KneserNey.train(docs_df.limit(20))
    expected = sorted(model.perplexities(docs_df).collect())
    rows_read = spark.sparkContext.accumulator(0)
    original_statistics = kneser_ney._statistics
    monkeypatch.setattr(
        kneser_ney,
        "_statistics",
        lambda row: rows_read.add(1) or original_statistics(row),
    )
    sizing = SizingConfig(
        2000, model.n_ngrams // 4, fan_out, waves=2, least_wave_positions=1
    )
    assert sorted(model.perplexities(docs_df, sizing).collect()) == expected
    assert rows_read.value == model.counts.where("size > 0").count()
