"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from airshed.llm import pii, queries
from airshed.llm.boosting import BoostedTrees
from airshed.llm.pii_candidates import (
    PII_TYPES,
    find_candidate_spans,
    find_strict_spans,
)
from airshed.llm.pii_examples import generate_synthetic_examples
from tests.llm.made_up import create_documents_df, to_sorted_tuples, sha256


def extract_digits(value):
    return [int(character) for character in value if character in "0123456789"]


def is_valid_card_number(digits):
    checksum = sum(digits[-1::-2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]
    )
    return 13 <= len(digits) <= 19 and checksum % 10 == 0


STRICT_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: is_valid_card_number(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text):
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in STRICT_FORMATS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark, medium_tables):
    return pii.SpanModel.fit(
        generate_synthetic_examples(queries.read(spark, medium_tables))
    )


def redact_texts(spark, model, texts):
    return [
        row.text
        for row in sorted(
            pii.redact(create_documents_df(spark, texts), model).collect()
        )
    ]


@pytest.mark.parametrize(
    "rows, folder", [("awkward", "awkward_corpus"), ("given", "medium_tables")]
)
def test_strict_spans_match_reference_and_plain_prose_has_no_spans(
    spark, request, rows, folder
):
    expected = []
    for row in request.getfixturevalue(rows):
        spans = find_reference_spans(row["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == pii_type for span in spans) for pii_type in PII_TYPES)
        expected.append(
            (
                row["doc_id"],
                *counts,
                sha256(serialized_spans),
                serialized_spans,
                row["text"] or "",
            )
        )
    actual = to_sorted_tuples(
        queries.personal_data(spark, request.getfixturevalue(folder)).collect()
    )
    for (*summary, spans), (*expected_summary, strict_spans, text) in zip(
        actual, to_sorted_tuples(expected), strict=True
    ):
        assert summary == expected_summary
        assert all(span in spans.split(",") for span in strict_spans.split(",") if span)
        assert re.search("[0-9@]", text) or not spans


def test_strict_spans_match_reference_on_fuzzed_texts():
    rng = random.Random(2)
    fragments = [
        *"a_@@..+- ()é٣",
        "b.c",
        "1",
        "25",
        "0255",
        "256",
        "1.2.",
        "4111 1111",
        "11111111",
        "+49 30",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(30_000)
    ]
    assert {span.kind for text in texts for span in find_strict_spans(text)} == set(
        PII_TYPES
    )
    assert [find_strict_spans(text) for text in texts] == [
        find_reference_spans(text) for text in texts
    ]


@pytest.mark.parametrize("unit", ["a", "7", "a.", "a@", "+1", ":", "1.", " at "])
def test_scans_long_runs_in_linear_time(unit):
    text = unit * 50_000 + " @ 1.1.1."
    start_time = time.process_time()
    find_strict_spans(text), list(find_candidate_spans(text))
    assert time.process_time() - start_time < 5


def test_model_redacts_pii_missed_by_strict_formats(spark, model):
    cases = {
        "😀 Write to jo.doe@mail.example.com.": "😀 Write to [EMAIL].",
        "Reach me: jodoe [at] example [dot] org today": "Reach me: [EMAIL] today",
        "oder müller@bücher.de bitte": "oder [EMAIL] bitte",
        "Please call (415) 555-0134 tomorrow": "Please call [PHONE] tomorrow",
        "from 2001:db8::8a2e:7334 and 192.0.2.17 too": "from [IP] and [IP] too",
        "paid with 4111.1111.1111.1111 again": "paid with [CARD] again",
        "both +1 (415) 555-0134 4111111111111111 here": "both [PHONE] [CARD] here",
    }
    assert redact_texts(spark, model, cases) == list(cases.values())


def test_does_not_redact_hard_negatives(spark, model):
    texts = [
        "It happened on 2021-03-04 at 12:30:45 sharp",
        "In the years 1998-2004 some 12 500 000 people moved",
        "See ISBN 978-3-161-48410-0 and order 4111111111111112 for more",
        "The ratio is 0.41421356 in version 3.2.1.4567 of std::vector",
        "The digest beb071129071368dda607a74849 names the file",
        "We met at home.Then we left",
    ]
    assert redact_texts(spark, model, texts) == texts


def test_precision_and_recall_on_held_out_examples(spark, small_tables, model):
    examples = generate_synthetic_examples(
        queries.read(spark, small_tables), count=2000, seed=99
    )
    rows = pii.redact(
        create_documents_df(spark, (text for text, _ in examples)), model
    ).collect()
    predicted_spans = {(row.doc_id, *span[:3]) for row in rows for span in row.spans}
    expected_spans = {
        (doc_id, *span) for doc_id, (_, spans) in enumerate(examples) for span in spans
    }
    assert len(predicted_spans & expected_spans) > 0.95 * len(expected_spans)
    assert len(predicted_spans & expected_spans) > 0.95 * len(predicted_spans)


def test_boosting_learns_feature_interaction():
    features = np.random.default_rng(0).integers(0, 10, (4000, 5))
    labels = (features[:, 1] > 2) & ((features[:, 3] == 4) | (features[:, 0] > 7))
    trees = BoostedTrees.fit(features[:3000], labels[:3000])
    assert ((trees.probabilities(features[3000:]) > 0.5) == labels[3000:]).all()


def test_preserves_extra_columns_without_shuffle(cluttered, model):
    redacted = pii.redact(cluttered.withColumn("text", F.lit("at 192.0.2.1")), model)
    assert "Exchange" not in redacted._jdf.queryExecution().executedPlan().toString()
    row = redacted.first()
    assert (row.text, row.spans, row["with.dot"]) == (
        "at [IP]",
        [("ip", 3, 12, True, 1.0)],
        "extra",
    )
