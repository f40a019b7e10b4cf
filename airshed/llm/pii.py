"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Spans matching a strict format are always redacted. In addition, permissive matchers generate overlapping candidates,
which boosted trees score by format and context. Candidates are then filtered by a per-type threshold calibrated on
held-out examples. Everything runs in the scan stage, so the text is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airshed.llm.batches import map_texts
from airshed.llm.boosting import BoostedTrees
from airshed.llm.pii_candidates import (
    PII_TYPES,
    Span,
    find_candidate_spans,
    find_strict_spans,
    features,
)
from airshed.llm.pii_examples import Example

_OUTPUT_SCHEMA = "text string, spans array<struct<kind: string, start: bigint, end: bigint, certain: boolean, score: double>>"
_SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
    "certain": pa.bool_(),
    "score": pa.float64(),
}
_CALIBRATION_FRACTION = 1 / 3
_CANDIDATE_BATCH_SIZE = 50_000


class SpanModel(NamedTuple):
    """A boosted-tree classifier for candidate spans, with a redaction threshold per PII type."""

    trees: BoostedTrees
    thresholds: dict[str, float]

    @staticmethod
    def fit(examples: Sequence[Example], precision: float = 0.98) -> SpanModel:
        """Train on the first two thirds of the examples to predict which candidates exactly match a labelled span.

        Each PII type's threshold is the lowest score that reaches `precision` on the last third, with a floor of 0.5.
        Types that never reach it are only redacted on strict matches.
        """
        split = round(len(examples) * (1 - _CALIBRATION_FRACTION))
        trees = BoostedTrees.fit(*_label_candidates(examples[:split])[1:])
        kinds, feature_matrix, labels = _label_candidates(examples[split:])
        scores = trees.probabilities(feature_matrix)
        thresholds = {
            kind: _calibrate_threshold(
                scores[kinds == kind], labels[kinds == kind], precision
            )
            for kind in PII_TYPES
        }
        return SpanModel(trees, thresholds)

    def accepted(self, texts: Iterable[str]) -> Iterator[tuple[int, float, Span]]:
        """Yield (text index, score, span) for each candidate that meets its threshold."""
        candidates = (
            (index, text, span)
            for index, text in enumerate(texts)
            for span in find_candidate_spans(text)
        )
        for batch in batched(candidates, _CANDIDATE_BATCH_SIZE):
            scores = self.trees.probabilities(
                np.array([features(text, span) for _, text, span in batch], np.uint8)
            )
            for (index, _, span), score in zip(batch, scores.tolist()):
                if score >= self.thresholds[span.kind]:
                    yield index, score, span


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace PII in each full `text` with placeholders such as `[EMAIL]`, and add a `spans` column.

    Span offsets are in code points of the input text. Spans are sorted in `PII_TYPES` order, then by start. Strict
    matches are `certain` and score 1. Among overlapping candidates, the highest-scoring one is added (ties go to the
    earlier, then the longer) unless strict matches already cover it. Overlapping spans share the first's placeholder.

    Null text becomes an empty string. All rows, including duplicates, are preserved with their other (nullable) columns.
    """

    def redact_batch(encoded_texts: pa.Array) -> list[pa.Array]:
        texts = [text.decode(errors="replace") for text in encoded_texts.to_pylist()]
        candidates_by_text = [[] for _ in texts]
        for index, score, span in model.accepted(texts):
            candidates_by_text[index].append((score, span))
        spans = [
            _select_spans(text, candidates)
            for text, candidates in zip(texts, candidates_by_text)
        ]
        return [
            pa.array(map(_mask_spans, texts, spans), pa.string()),
            pa.array(spans, pa.list_(pa.struct(_SPAN_FIELDS))),
        ]

    return map_texts(docs, _OUTPUT_SCHEMA, lambda: redact_batch)


def _label_candidates(
    examples: Sequence[Example],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the PII types, features and ground-truth labels of all candidates."""
    labelled_candidates = [
        (span.kind, features(text, span), span in spans)
        for text, spans in examples
        for span in find_candidate_spans(text)
    ]
    if not labelled_candidates:
        raise ValueError(
            "there are too few examples with candidates to fit and calibrate on"
        )
    return tuple(map(np.array, zip(*labelled_candidates)))


def _calibrate_threshold(
    scores: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    negated_thresholds, inverse = np.unique(-scores, return_inverse=True)
    meets_precision = np.cumsum(np.bincount(inverse, labels)) >= precision * np.cumsum(
        np.bincount(inverse)
    )
    return (
        max(-float(negated_thresholds[meets_precision][-1]), 0.5)
        if meets_precision.any()
        else float("inf")
    )


def _select_spans(text: str, candidates: list[tuple[float, Span]]) -> list[tuple]:
    selected = [(*span, True, 1.0) for span in find_strict_spans(text)]
    if candidates:
        strict_mask, candidate_mask = np.zeros((2, len(text)), bool)
        for _, start, end, *_ in selected:
            strict_mask[start:end] = True
        for score, span in sorted(
            candidates, key=lambda pair: (-pair[0], pair[1].start, -pair[1].end)
        ):
            if not candidate_mask[span.start : span.end].any():
                candidate_mask[span.start : span.end] = True
                if not strict_mask[span.start : span.end].all():
                    selected.append((*span, False, score))
    return sorted(selected, key=lambda span: (PII_TYPES.index(span[0]), *span[1:]))


def _mask_spans(text: str, spans: list[tuple]) -> str:
    parts, position = [], 0
    for kind, start, end, *_ in sorted(spans, key=lambda span: span[1]):
        if start >= position:
            parts += text[position:start], f"[{kind.upper()}]"
        position = max(position, end)
    return "".join([*parts, text[position:]])
