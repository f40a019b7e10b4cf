"""Stage-by-stage tests for the corpus pipeline. All spam and PII are synthetic."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from airshed.llm import queries
from airshed.llm.storing import store
from tests.llm.made_up import (
    CONFLICTING_COLUMN_NAMES,
    document,
    generate_prose,
    write_corpus,
)


def test_stages_apply_expected_changes_and_preserve_clean_documents_and_extra_columns(
    spark, tmp_path
):
    rng = random.Random(11)
    clean_texts = {doc_id: generate_prose(rng, 300) for doc_id in range(100)}
    original, passage, prefix, suffix, message = (
        generate_prose(rng, length) for length in (4000, 60, 150, 150, 200)
    )
    dirty_texts = {
        200: "BUY!! NOW!! " * 100,
        201: original,
        202: original,
        203: original + " ta",
        204: f"{prefix} {passage}",
        205: f"{passage} {suffix}",
        206: f"{message} jo.doe@example.com",
        207: passage,
    }
    labels = [{"doc_id": doc_id, "quality": 1, "toxic": 0} for doc_id in range(70)]
    corpus_dir = write_corpus(
        tmp_path,
        (document(*item) for item in (clean_texts | dirty_texts).items()),
        labels,
    )
    docs = queries.read(spark, corpus_dir).select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in (*CONFLICTING_COLUMN_NAMES, "with.dot")
        ),
    )
    expected_dtypes, expected_texts = docs.dtypes, clean_texts | dirty_texts
    expected_changes = [
        {200: None},
        {202: None, 203: None},
        {204: prefix, 205: suffix, 207: None},
        {206: f"{message} [EMAIL]"},
    ]

    for (_, stage), stage_changes in zip(corpus_pipeline.STAGES, expected_changes):
        docs = store(stage(spark, docs, corpus_dir))
        expected_texts = {
            doc_id: text
            for doc_id, text in (expected_texts | stage_changes).items()
            if text
        }
        rows = docs.collect()
        assert docs.dtypes == expected_dtypes
        assert sorted((row.doc_id, row.text) for row in rows) == sorted(
            expected_texts.items()
        )
        assert all(
            row.n_chars == len(row.text) and set(row[5:]) == {"extra"} for row in rows
        )

    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir).collect()
    assert {row.doc_id for row in pieces} == set(expected_texts)
    assert all(len(row.ids) == 4 * row.length for row in pieces)


def test_handles_edge_case_documents_and_deduplicates_rows(spark, awkward_corpus):
    doc_ids = [
        row.doc_id
        for row in corpus_pipeline.run(spark, awkward_corpus)
        .filter("piece = 0")
        .collect()
    ]
    assert len(doc_ids) > 120 and None in doc_ids
    assert [doc_ids.count(doc_id) for doc_id in (10, 11, 12, 20)] == [1, 1, 1, 2]


def test_empty_corpus_produces_no_sequences(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
