"""Queries that run each corpus operator on the full tables of a data directory, reducing large outputs to digests."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm import (
    bpe,
    deleted_interpolation,
    packing,
    pii,
    quality_classifier,
    quality_rules,
    sharding,
    simhash,
    substring_dedup,
    top_k,
)
from airshed.llm.hashing import WORD_PATTERN
from airshed.llm.pii_candidates import PII_TYPES
from airshed.llm.pii_examples import generate_synthetic_examples
from airshed.sources.dataset import table_path

PACKING_TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    """Read the `documents`, `labels` or `embeddings` table."""
    return spark.read.parquet(table_path(data_dir, table))


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary in `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model trained on the trusted documents, and whether it is kept."""
    docs = read(spark, data_dir)
    trusted = quality_classifier.filter_trusted_documents(
        docs, read(spark, data_dir, "labels")
    )
    return quality_classifier.classify(docs, trusted).drop("content_key")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into 2048-token sequences and return each chunk's position and token id checksum."""
    chunks = packing.tokenize_and_split(
        read(spark, data_dir), resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    )
    return packing.assign_to_sequences(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of the strict-format PII spans, plus all redacted spans."""

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    docs = read(spark, data_dir).select("doc_id", "text")
    strict_spans = F.filter("spans", lambda span: span.certain)
    return pii.redact(
        docs, pii.SpanModel.fit(generate_synthetic_examples(docs))
    ).select(
        "doc_id",
        *(
            F.expr(
                f"bigint(size(filter(spans, s -> s.certain AND s.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in PII_TYPES
        ),
        F.sha2(serialize_spans(strict_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts of words in repeated passages of 35 or more words, and a digest of the rest."""
    cleaned = substring_dedup.remove_repeats(
        read(spark, data_dir).select("doc_id", "text"), window=35
    )
    remaining_text = F.concat_ws(
        " ", F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(remaining_text, 256).alias("kept_sha256"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, and digests of the token ids and the decoded bytes."""
    ranks = bpe.load_ranks(resolve_tokenizer_path(MULTILINGUAL_RANKS, tokenizer_dir))
    return bpe.encode_documents(
        read(spark, data_dir).select("doc_id", "text"), ranks, with_decoded=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by inner product for every fiftieth vector, excluding the vector itself."""
    vectors = read(spark, data_dir, "embeddings")
    return top_k.top_inner_products(
        vectors.filter("vec_id % 50 = 0"), vectors, k=5, scale=256
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals, boilerplate removal counts and whether it is kept."""
    result = quality_rules.apply_rules(read(spark, data_dir))
    return result.select(
        "doc_id",
        *quality_rules.SIGNALS,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards of near-equal byte size. A record is its text plus an 8-byte header."""
    text = F.coalesce("text", F.lit(""))
    records = read(spark, data_dir).select(
        "doc_id",
        "lang",
        "source",
        (F.octet_length(text).cast("bigint") + 8).alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    dimensions = [F.col("lang"), F.col("source"), F.log2("size"), F.col("doc_id")]
    return sharding.assign_shards(
        records, F.col("size"), dimensions, shards=24
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model, holding out a seventh of the documents."""
    is_held_out = F.expr("crc32(string(doc_id)) % 7 <=> 2")
    return deleted_interpolation.score_documents(
        read(spark, data_dir), is_held_out, order=3
    )
