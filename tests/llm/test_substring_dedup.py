import random
from collections import Counter

import pytest

from airshed.llm import queries
from airshed.llm.count_join import SizingConfig
from airshed.llm.substring_dedup import remove_repeats
from tests.llm.made_up import create_documents_df, to_sorted_tuples, sha256, split_words


def find_reference_duplicate_positions(texts, window):
    documents = [split_words(text) for text in texts]
    ngrams_by_doc = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in documents
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    return [
        {
            position
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for position in range(i, i + window)
        }
        for ngrams in ngrams_by_doc
    ]


@pytest.mark.parametrize(
    "rows, folder", [("awkward", "awkward_corpus"), ("given", "medium_tables")]
)
def test_query_matches_brute_force(spark, request, rows, folder):
    rows, expected = request.getfixturevalue(rows), []
    for row, duplicate_positions in zip(
        rows, find_reference_duplicate_positions([row["text"] for row in rows], 35)
    ):
        words = split_words(row["text"])
        cleaned_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in duplicate_positions
        )
        expected.append(
            (row["doc_id"], len(words), len(duplicate_positions), sha256(cleaned_text))
        )
    assert to_sorted_tuples(
        queries.repeated_passages(spark, request.getfixturevalue(folder)).collect()
    ) == to_sorted_tuples(expected)


@pytest.mark.parametrize(
    "window, vocabulary, fan_out", [(1, 3000, 512), (8, 3, 3), (13, 2, 2)]
)
def test_duplicate_spans_are_maximal_across_chunks_shards_and_fan_outs(
    spark, window, vocabulary, fan_out
):
    rng = random.Random(window)
    texts = [
        " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(rng.randrange(80)))
        for _ in range(100)
    ]
    cleaned_df = remove_repeats(
        create_documents_df(spark, texts), window, SizingConfig(700, 500, fan_out)
    )
    rows = sorted(cleaned_df.collect())
    expected = find_reference_duplicate_positions(texts, window)
    assert 0 < sum(row.n_removed for row in rows) < sum(row.n_words for row in rows)
    for row, duplicate_positions in zip(rows, expected, strict=True):
        assert {
            position for start, end in row.repeats for position in range(start, end)
        } == duplicate_positions
        assert all(
            span.end < next_span.start
            for span, next_span in zip(row.repeats, row.repeats[1:])
        )


def test_detects_full_window_at_every_offset_and_ignores_shorter_matches(spark):
    def make_text(doc_id, offset, prefix, length):
        unique_words = [f"own{doc_id}-{i}" for i in range(offset + 3)]
        return " ".join(
            [
                *unique_words[:offset],
                *(f"{prefix}-{i}" for i in range(length)),
                *unique_words[offset:],
            ]
        )

    cases = [
        (offset, f"p{pair}-{length}", length)
        for pair in range(19)
        for length in (34, 35)
        for offset in (pair, 7)
    ]
    cleaned_df = remove_repeats(
        create_documents_df(
            spark, (make_text(doc_id, *case) for doc_id, case in enumerate(cases))
        )
    )
    assert [row.n_removed for row in sorted(cleaned_df.collect())] == [
        35 * (length == 35) for *_, length in cases
    ]


def test_preserves_whitespace_in_remaining_text(spark):
    texts = [
        "a\tb  X Y Z\nc\n",
        " X Y Z d",
        "e\n\nX  Y\nZ\n",
        " alone\n here ",
        "",
        None,
    ]
    cleaned_rows = sorted(
        remove_repeats(create_documents_df(spark, texts), window=3).collect()
    )
    assert [row.text for row in cleaned_rows] == [
        "a\tb  c\n",
        " d",
        "e",
        " alone\n here ",
        "",
        None,
    ]


def test_preserves_extra_columns_and_overwrites_conflicting_columns(cluttered):
    row = remove_repeats(cluttered).first().asDict()
    assert sorted(row) == sorted(cluttered.columns)
    assert row["chunk"] == row["with.dot"] == "extra" and row["n_words"] == len(
        split_words(row["text"])
    )
