"""Document quality classification by perplexity under a language model trained on trusted text."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.llm.count_join import SizingConfig
from airshed.llm.kneser_ney import SIZING, KneserNey
from airshed.llm.storing import content_key, passing, store, materialize_with_cleanup
from airshed.operators.joins import MAX_BROADCAST_ROWS, join_lookup

# One in this many trusted texts is held out of training to measure the perplexity of unseen trusted text.
_CALIBRATION_FOLDS = 5

# Quantiles are computed from a log-scale histogram of all perplexities, with this many bins per power of ten.
_STEPS_PER_DECADE = 1000

_IDENTITY_COLUMNS = ("doc_id", "lang", "text")


def filter_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return documents labelled `quality` 1 and never low-quality or `toxic`. Null ids and labels are ignored."""
    trust_flags = labels.groupBy("doc_id").agg(
        F.expr("min(quality) = 1 AND zeroifnull(max(toxic)) = 0").alias("trusted")
    )
    ids = store(trust_flags.filter("trusted").select("doc_id"))
    return docs.join(
        F.broadcast(ids) if ids.count() <= MAX_BROADCAST_ROWS else ids.hint("merge"),
        "doc_id",
        "semi",
    )


def classify(
    docs: DataFrame,
    trusted: DataFrame,
    order: int = 3,
    trusted_quantile: float = 0.99,
    corpus_quantile: float = 0.5,
    tolerance: float = 3.0,
    sizing: SizingConfig = SIZING,
) -> DataFrame:
    """Classify each document with a Kneser-Ney model trained on `trusted`, which must have `lang` and `text`.

    A language's `threshold` is the `trusted_quantile` of the perplexities of its held-out trusted texts. If there are
    too few to estimate that quantile (under 100 for 0.99), it is at least `tolerance` times the `corpus_quantile` over
    all its documents, so that a language with little or no trusted text is not filtered out entirely.

    Returns, per input row, `doc_id`, `lang`, `n_tokens`, `perplexity`, `threshold`, `kept` (true at or below the
    threshold) and the `content_key` required by `filter_accepted`. A null `lang` is treated as a separate language,
    and null text as empty. Texts are not truncated. Ids may be null or non-unique, duplicate rows get identical
    results, and other columns are ignored. Without trusted text, all perplexities are equal and every row is kept.
    """
    is_held_out = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_FOLDS)) == 0
    corpus = docs.select(
        *_IDENTITY_COLUMNS,
        content_key(*_IDENTITY_COLUMNS).alias("content_key"),
        F.lit(False).alias("calibrates")
    )
    calibration = trusted.filter(is_held_out).select(
        "lang", "text", F.lit(True).alias("calibrates")
    )

    def train_and_score() -> DataFrame:
        with passing(
            docs.sparkSession,
            lambda: KneserNey.train(trusted.filter(~is_held_out), order, sizing),
        ) as model:
            score = model.scorer(
                corpus.unionByName(store(calibration), allowMissingColumns=True), sizing
            )
        return score()

    scored = materialize_with_cleanup(docs.sparkSession, train_and_score).withColumn(
        "language", F.xxhash64("lang")
    )
    thresholds = store(
        _compute_thresholds(scored, trusted_quantile, corpus_quantile, tolerance)
    )
    return join_lookup(
        scored.filter("NOT calibrates"),
        thresholds,
        ["language"],
        ["perplexity", "doc_id"],
    ).selectExpr(
        "doc_id",
        "lang",
        "n_tokens",
        "perplexity",
        "threshold",
        "perplexity <= threshold AS kept",
        "content_key",
    )


def filter_accepted(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the rows of `docs`, unchanged, that `classify` did not reject in `verdicts`."""
    rejected_keys = verdicts.filter("NOT kept").select("content_key").distinct()
    keyed_docs = docs.select(
        F.struct("*").alias("document"),
        content_key(*_IDENTITY_COLUMNS).alias("content_key"),
    )
    return keyed_docs.join(
        store(rejected_keys).hint("shuffle_hash"), "content_key", "anti"
    ).select("document.*")


def _compute_thresholds(
    scored: DataFrame, trusted_quantile: float, corpus_quantile: float, tolerance: float
) -> DataFrame:
    bin_index = F.ceil(F.log10("perplexity") * _STEPS_PER_DECADE).alias("step")
    group_window = Window.partitionBy("language", "calibrates")
    cumulative_share = F.sum("count").over(group_window.orderBy("step")) / F.sum(
        "count"
    ).over(group_window)
    quantile = F.pow(10, F.min("step") / _STEPS_PER_DECADE)
    trusted_cutoff = F.max(F.when(F.col("calibrates"), F.col("quantile")))
    corpus_baseline = F.max(F.when(~F.col("calibrates"), F.col("quantile")))
    has_enough_trusted = F.bool_or(
        F.col("calibrates")
        & ((F.col("texts") - 1) / F.col("texts") >= trusted_quantile)
    )
    threshold = F.when(has_enough_trusted, trusted_cutoff).otherwise(
        F.greatest(trusted_cutoff, tolerance * corpus_baseline)
    )
    return (
        scored.groupBy("language", "calibrates", bin_index)
        .count()
        .withColumns(
            {"share": cumulative_share, "texts": F.sum("count").over(group_window)}
        )
        .filter(
            F.col("share")
            >= F.when(F.col("calibrates"), trusted_quantile).otherwise(corpus_quantile)
        )
        .groupBy("language", "calibrates")
        .agg(quantile.alias("quantile"), F.max("texts").alias("texts"))
        .groupBy("language")
        .agg(threshold.alias("threshold"))
    )
