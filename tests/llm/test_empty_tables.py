from concurrent.futures import ThreadPoolExecutor

from airshed.llm import queries

EXPECTED_SCHEMAS = {
    queries.perplexity_verdicts: (
        "doc_id bigint, lang string, n_tokens bigint, perplexity double, threshold double, kept boolean"
    ),
    queries.packed_pieces: (
        "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"
    ),
    queries.simhash_groups: "doc_id bigint, fingerprint string, component_id bigint",
    queries.personal_data: (
        "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string"
    ),
    queries.repeated_passages: "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string",
    queries.token_round_trip: "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    queries.nearest_embeddings: "query_id bigint, rank int, vec_id bigint, score bigint",
    queries.rule_verdicts: (
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, base_failed boolean, kept boolean, n_removed_lines bigint, n_removed_words bigint"
    ),
    queries.balanced_shards: (
        "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int"
    ),
    queries.language_model_scores: (
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
        "base_score double, score double"
    ),
}


def test_empty_tables_produce_empty_results_with_expected_schema(spark, empty_corpus):
    def run_query(query):
        result = query(spark, empty_corpus)
        return ", ".join(map(" ".join, result.dtypes)), result.collect()

    with ThreadPoolExecutor(4) as pool:
        assert list(pool.map(run_query, EXPECTED_SCHEMAS)) == [
            (schema, []) for schema in EXPECTED_SCHEMAS.values()
        ]
