import random
from collections import Counter

import pytest

from airshed.llm import queries
from airshed.llm.quality_rules import apply_rules
from tests.llm.made_up import (
    document,
    frame,
    create_documents_df,
    to_sorted_tuples,
    generate_prose,
    split_words,
)


def compute_reference_signals(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    duplicate_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 10 or 100 * len(duplicate_positions) > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(duplicate_positions),
        failed,
    )


def make_unique_words(prefix_id, count):
    return " ".join(f"{chr(0x4E00 + prefix_id)}{chr(0x4E00 + i)}" for i in range(count))


@pytest.mark.parametrize(
    "rows, folder", [("awkward", "awkward_corpus"), ("given", "medium_tables")]
)
def test_signals_match_brute_force_without_python_udfs(spark, request, rows, folder):
    results = queries.rule_verdicts(spark, request.getfixturevalue(folder))
    plan = results._jdf.queryExecution().executedPlan().toString()
    assert not any(name in plan for name in ("Python", "Arrow", "Pandas"))
    results = results.collect()
    expected = [
        (row["doc_id"], *compute_reference_signals(row["text"]))
        for row in request.getfixturevalue(rows)
    ]
    assert to_sorted_tuples(row[:7] for row in results) == to_sorted_tuples(expected)
    assert not any(row.kept for row in results if row.base_failed)
    assert sum(row.kept for row in results) > 0.98 * sum(
        not row.base_failed for row in results
    )


def test_signals_match_brute_force_on_repetitive_texts(spark):
    rng = random.Random(9)
    fragments = ["a ", "b ", "a\n", "\n", "\r\n", "<# ", "😀\t"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(500)]
    texts += ["\n".join(f"line {i % 40_000}" for i in range(60_000))]
    rows = sorted(
        apply_rules(create_documents_df(spark, texts))
        .drop("lang", "source", "n_chars", "text")
        .collect()
    )
    assert [row[1:7] for row in rows] == [
        compute_reference_signals(text) for text in texts
    ]


def test_counts_boilerplate_by_host_and_distinct_document_and_rejects_short_results(
    spark,
):
    def make_footer(n):
        return (
            f"{' ' * n}COPYRIGHT {2000 + n}  by\tus\r" if n % 2 else "copyright 1 by us"
        )

    rows = [
        document(
            n,
            f"{make_unique_words(n, 12)}\n\n{make_footer(n)}\n{make_unique_words(n, 1)}",
            source=None,
        )
        for n in range(3)
    ]
    rows += [document(3, f"{make_footer(3)}\n{make_unique_words(3, 9)}", source=None)]
    rows += [
        document(
            n, f"{make_unique_words(n, 12)}\n{make_footer(0)}", source="at the limit"
        )
        for n in range(4, 7)
    ]
    rows += [
        document(n, f"{make_unique_words(7, 12)}\n{make_footer(0)}", source="copies")
        for n in (7, 7, 8, 9, 10, 11)
    ]
    results = (
        apply_rules(frame(spark, rows), max_documents=3).orderBy("doc_id").collect()
    )
    assert [row.text for row in results[:3]] == [
        f"{make_unique_words(n, 12)}\n\n{make_unique_words(n, 1)}" for n in range(3)
    ]
    assert [row.text for row in results[4:]] == [row["text"] for row in rows[4:]]
    outcomes = [
        (row.n_removed_lines, row.n_removed_words, row.base_failed, row.kept)
        for row in results
    ]
    assert (
        outcomes
        == [(1, 4, False, True)] * 3
        + [(1, 4, False, False)]
        + [(0, 0, False, True)] * 9
    )


def test_boilerplate_must_also_exceed_max_share_on_large_hosts(spark):
    footers = (
        [make_unique_words(5000, 30)] * 400
        + [make_unique_words(5001, 30)] * 100
        + [""] * 500
    )
    texts = [
        f"{make_unique_words(n, 20 + n % 2 * 10)}\n{footer}"
        for n, footer in enumerate(footers)
    ]
    results = (
        apply_rules(create_documents_df(spark, texts), max_share=0.1)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.n_removed_lines for row in results] == [1] * 400 + [0] * 600
    assert [row.kept for row in results] == [False, True] * 200 + [True] * 600


def test_removes_high_frequency_lines_regardless_of_host_size(spark):
    footers = [make_unique_words(5000, 30)] * 101 + [make_unique_words(5001, 30)] * 100
    texts = [
        f"{make_unique_words(n, 12)}\n{footer}" for n, footer in enumerate(footers)
    ]
    texts += [
        f"{make_unique_words(n // 250, 1)} {make_unique_words(n % 250, 1)}"
        for n in range(55_000)
    ]
    results = (
        apply_rules(create_documents_df(spark, texts))
        .where("doc_id < 201")
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.n_removed_lines, row.kept) for row in results] == [
        (1, False)
    ] * 101 + [(0, True)] * 100


def test_preserves_extra_columns_and_overwrites_conflicting_columns(cluttered):
    row = apply_rules(cluttered, host="host").first().asDict()
    assert set(cluttered.columns) < set(row)
    assert row["document"] == row["with.dot"] == "extra" and isinstance(
        row["kept"], bool
    )


def test_clean_prose_is_unchanged(spark):
    rng = random.Random(1)
    texts = [generate_prose(rng, 80).replace("\n", " ") for _ in range(50)]
    assert [
        (row.text, row.kept)
        for row in sorted(apply_rules(create_documents_df(spark, texts)).collect())
    ] == [(text, True) for text in texts]
