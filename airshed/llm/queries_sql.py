"""DuckDB equivalents of the corpus queries that can be expressed in SQL. Input tables must have unique ids."""

from airshed.llm.hashing import WORD_PATTERN

_TEXTS_CTE = f"""
texts AS (
    SELECT doc_id, source, coalesce(text, '') AS body, regexp_extract_all(body, '{WORD_PATTERN}') AS words
    FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)"""


def _covered(window: int, partition_by: str) -> str:
    """Build CTEs for the word positions covered by a `passage` of `window` words that repeats within its partition."""
    return f"""
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {window - 1} FOLLOWING)
    QUALIFY count(*) OVER ahead = {window}
),
twins AS (SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY {partition_by}) > 1),
covered AS (SELECT DISTINCT doc_id, place + unnest(range({window})) AS place FROM twins)"""


REPEATED_PASSAGES = f"""
WITH {_TEXTS_CTE}, {_covered(35, "passage")},
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS joined
    FROM placed ANTI JOIN covered USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(joined, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT asking.vec_id AS query_id, other.vec_id, list_dot_product(asking.vector, other.vector)::BIGINT AS score
    FROM vectors asking JOIN vectors other ON asking.vec_id % 50 = 0 AND asking.vec_id <> other.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""

RULE_VERDICTS = f"""
WITH {_TEXTS_CTE}, {_covered(5, "doc_id, passage")},
repeats AS (SELECT doc_id, count(*) AS repeated FROM covered GROUP BY doc_id),
hosted AS (SELECT *, count(DISTINCT md5(body)) OVER (PARTITION BY source) AS host_texts FROM texts),
split AS (
    SELECT doc_id, source, host_texts, md5(body) AS digest, unnest(string_split(body, chr(10))) AS line FROM hosted
),
lines AS (
    SELECT *, regexp_extract_all(regexp_replace(lower(line), '[0-9]+', '0', 'g'), '{WORD_PATTERN}') AS plain
    FROM split WHERE len(plain) > 0
),
judged AS (
    SELECT *, count(DISTINCT digest) OVER (PARTITION BY source, plain)
              > least(greatest(10, 0.002 * host_texts), 100) AS frequent
    FROM lines
),
removals AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS again, count(*) FILTER (frequent) AS removed_lines,
           (sum(len(plain)) FILTER (frequent))::BIGINT AS removed_words
    FROM judged GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(coalesce(array_to_string(words, ''), '')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, coalesce(again, 0) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       NOT base_failed AND coalesce(removed_words, 0) <= least(n_words - 10, n_words / 2) AS kept,
       coalesce(removed_lines, 0) AS n_removed_lines, coalesce(removed_words, 0) AS n_removed_words
FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN removals USING (doc_id)
"""
