"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the last
preserve the document schema, recomputing `n_chars` when they modify the text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm import packing, pii, quality_classifier, simhash, substring_dedup
from airshed.llm.pii_examples import generate_synthetic_examples
from airshed.llm.queries import PACKING_TOKENIZER, read, resolve_tokenizer_path
from airshed.llm.storing import store


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with high perplexity under a model trained on those marked as high quality in `labels`.

    Null text is treated as empty and duplicate rows get the same result. With no trusted documents, all rows are kept.
    """
    trusted = quality_classifier.filter_trusted_documents(
        docs, read(spark, sf_dir, "labels")
    )
    return quality_classifier.filter_accepted(
        docs, quality_classifier.classify(docs, trusted)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group. Identical rows and null or empty texts are also deduplicated."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicated passages of at least 35 words, and drop documents whose words were all removed.

    Null or empty texts have no words to remove and pass through unchanged.
    """
    cleaned = substring_dedup.remove_repeats(_pack_metadata(docs), window=35)
    return _unpack_metadata(cleaned.filter("n_removed = 0 OR n_removed < n_words"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as `[EMAIL]`. All rows are kept, and null text becomes an empty string."""
    return _unpack_metadata(
        pii.redact(
            _pack_metadata(docs), pii.SpanModel.fit(generate_synthetic_examples(docs))
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize, split and pack documents into 2048-token sequences. Null or empty text yields a single EOS token."""
    packed = packing.pack_documents(docs, resolve_tokenizer_path(PACKING_TOKENIZER))
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("pii", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output in the shared directory."""
    docs = read(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def _pack_metadata(docs: DataFrame) -> DataFrame:
    """Select `text` and a struct of the other columns, avoiding name collisions with columns that operators add."""
    return docs.select(
        F.struct("*").withField("text", F.lit("")).alias("document"), "text"
    )


def _unpack_metadata(df: DataFrame) -> DataFrame:
    document = (
        F.col("document")
        .withField("text", F.col("text"))
        .withField("n_chars", F.length("text").cast("bigint"))
    )
    return df.select(document.alias("document")).select("document.*")
