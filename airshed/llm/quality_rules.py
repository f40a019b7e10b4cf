"""Rule-based cleaning in pure Spark SQL: per-document quality signals and per-host boilerplate removal."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.batches import alias_columns_by_position, rename_columns
from airshed.llm.hashing import WORD_PATTERN
from airshed.llm.storing import content_key, store
from airshed.operators.joins import join_lookup
from airshed.operators.slices import RangeSlices

SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_VERDICT_COLUMNS = ("base_failed", "kept", "n_removed_lines", "n_removed_words")
_SYMBOL = r"[#*$%&|<>]"
_SPACE = r"[\x20\x09-\x0D]+"
_REPEAT_WINDOW = 5


def apply_rules(
    docs: DataFrame,
    host: str = "source",
    max_documents: int = 10,
    max_share: float = 0.002,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    max_removed_percent: int = 50,
    hard_max_documents: int = 100,
) -> DataFrame:
    """Remove each host's boilerplate lines from `text` and apply the quality rules to every document.

    A line is boilerplate if it appears in more than `max_documents` and more than `max_share` of its host's distinct
    documents, or in more than `hard_max_documents` regardless of host size. Case, whitespace and digit values are
    ignored. Identical texts count as one document, so duplicates do not turn each other's lines into boilerplate.

    Adds the `text_signals` of the input text; `base_failed` if it has fewer than `min_words` words or more than
    `max_repeat_percent` of them in repeats; `n_removed_lines`; `n_removed_words`; and `kept`, which is false if it
    failed, lost more than `max_removed_percent` of its words or has fewer than `min_words` left. A count exactly at
    a limit passes.

    All rows are returned with their other columns, which may contain nulls. A null host is treated as a separate
    host. Null or empty text is left unchanged and fails. Texts are never truncated.
    """
    rows, original_names = alias_columns_by_position(docs)
    host = rows.columns[docs.columns.index(host)]
    passthrough_cols = [
        alias
        for alias, name in original_names.items()
        if name.lower() not in ("text", *SIGNALS, *_VERDICT_COLUMNS)
    ]
    key = content_key(host, "text").alias("document")
    host_docs = rows.select(F.xxhash64(host).alias("host"), key, "text")
    boilerplate = _find_boilerplate(
        host_docs, max_documents, max_share, hard_max_documents
    )
    rows = rows.select("*", key, F.inline(F.array(text_signals(F.col("text")))))

    n_words = F.col("n_words")
    n_removed = F.zeroifnull("removed_words")
    positions = F.col("positions")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    too_few_words_left = (n_words - n_removed < min_words) | (
        100 * n_removed > max_removed_percent * n_words
    )
    result = rows.join(boilerplate.hint("merge"), "document", "left").select(
        *passthrough_cols,
        F.when(positions.isNull(), F.col("text"))
        .otherwise(_remove_lines(F.col("text"), positions))
        .alias("text"),
        *SIGNALS,
        base_failed.alias("base_failed"),
        (~base_failed & ~too_few_words_left).alias("kept"),
        F.zeroifnull(F.array_size(positions)).cast("bigint").alias("n_removed_lines"),
        n_removed.alias("n_removed_words"),
    )
    return rename_columns(result, original_names)


def text_signals(text: Column) -> Column:
    """Compute the `SIGNALS` as a struct. All are 0 for null text.

    The signals count words, code points in words, characters from `#*$%&|<>`, non-blank lines that duplicate an
    earlier line, and words covered by a 5-gram that occurs more than once.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_signals(words: Column) -> Column:
        signals = (
            F.size(words),
            F.length(F.array_join(words, "")),
            F.length(text) - F.length(F.regexp_replace(text, _SYMBOL, "")),
            _let(lines, lambda lines: F.size(lines) - _count_distinct(lines)),
            _count_repeated_words(words),
        )
        return F.struct(
            *(
                signal.cast("bigint").alias(name)
                for name, signal in zip(SIGNALS, signals)
            )
        )

    return _let(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), compute_signals)


def _find_boilerplate(
    docs: DataFrame, max_documents: int, max_share: float, hard_max_documents: int
) -> DataFrame:
    """Return the line `positions` and word count (`removed_words`) of boilerplate, per `document` that has any."""
    normalized = F.trim(
        F.regexp_replace(
            F.regexp_replace(F.lower("content"), "[0-9]+", "0"), _SPACE, " "
        )
    )
    lines = store(
        docs.select(
            "host",
            "document",
            F.posexplode(F.split("text", "\n")).alias("position", "content"),
        )
        .withColumn("content", normalized)
        .selectExpr(
            "host",
            "document",
            "position",
            "xxhash64(host, content) AS line",
            "if(content = '', 0, octet_length(content) - octet_length(replace(content, ' ')) + 1) AS words",
        )
    )
    host_counts = store(
        lines.filter("position = 0")
        .groupBy("host")
        .agg(F.count_distinct("document").alias("documents"))
    )
    recurring_lines = (
        lines.filter("words > 0")
        .groupBy("host", "line")
        .agg(F.count_distinct(F.xxhash64("document")).alias("holders"))
        .filter(F.col("holders") > min(max_documents, hard_max_documents))
    )
    recurring_lines = join_lookup(
        store(recurring_lines), host_counts, ["host"], ["line"]
    )
    threshold = F.least(max_share * F.col("documents"), F.lit(hard_max_documents))
    boilerplate_lines = recurring_lines.filter(F.col("holders") > threshold).select(
        "line"
    )
    return (
        RangeSlices(lines, ["line"], ["document", "position"])
        .join(lines, boilerplate_lines.hint("merge"))
        .select("document", "position", "words")
        .distinct()
        .groupBy("document")
        .agg(
            F.collect_list("position").alias("positions"),
            F.sum("words").alias("removed_words"),
        )
    )


def _remove_lines(text: Column, positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), positions
        )
        return F.array_join(
            F.transform(remaining_positions, lambda position: lines[position]), "\n"
        )

    return _let(F.split(text, "\n"), join_remaining_lines)


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by repeated n-grams. Skips the sort when all n-gram hashes differ, as in most texts."""

    def ngram_at(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_REPEAT_WINDOW)]

    def build_entry(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *ngram_at(start)).alias("words"), start.alias("start")
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["words"].isin(
                F.get(sorted_ngrams, index - 1)["words"],
                F.get(sorted_ngrams, index + 1)["words"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(dup_starts: Column) -> Column:
        increments = F.transform(
            dup_starts,
            lambda start, index: F.least(
                start - F.get(dup_starts, index - 1), F.lit(_REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda total, count: total + count)

    n_ngrams = F.size(words) - _REPEAT_WINDOW + 1
    starts = F.sequence(F.lit(0), n_ngrams - 1)
    hashes = F.transform(starts, lambda start: F.xxhash64(*ngram_at(start)))
    return (
        F.when(n_ngrams < 2, 0)
        .when(F.size(F.array_distinct(hashes)) == n_ngrams, 0)
        .otherwise(
            _let(
                _let(
                    F.sort_array(F.transform(starts, build_entry)),
                    find_duplicate_starts,
                ),
                count_covered_words,
            )
        )
    )


def _count_distinct(strings: Column) -> Column:
    """Count distinct strings by sorting, because `array_distinct` takes quadratic time on strings."""

    def count_runs(sorted_strings: Column) -> Column:
        return F.size(
            F.filter(
                sorted_strings,
                lambda value, index: ~value.eqNullSafe(
                    F.get(sorted_strings, index - 1)
                ),
            )
        )

    return _let(F.sort_array(strings), count_runs)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it for every element."""
    return F.transform(F.array(value), body)[0]
