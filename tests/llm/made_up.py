"""Test documents. All content is synthetic, including the spam and PII."""

import hashlib
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMN_NAMES = """
    all block chunk component component_id content_key count document fingerprint first host ids key kept language
    length line n_removed n_tokens n_words offset original perplexity position rank repeats row score shard size slot
    spans start total turn weight
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two WORDS",
    "ÄÖÜ İ straße ΣΊΣΥΦΟΣ stay as they are",
    "no break em　wide\x1cseparator\x85next    \n\nend  x",
    "😀 𝒳 中文字符 \x00 zero 'll it's I'M <|endoftext|> 12345.6789\n\n\n  trailing  ",
    "x" * 30_000,
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def generate_prose(
    rng, n_words, syllables=("an", "ble", "ta", "on", "ré", "shi", "mo", "ul")
):
    """Generate sentences of synthetic words with a long-tailed frequency distribution."""
    words, is_sentence_start = [], True
    for _ in range(n_words):
        word = "".join(rng.choices(syllables, k=rng.choice((1, 1, 1, 2, 2, 3, 5))))
        word = word.capitalize() if is_sentence_start else word
        is_sentence_start = rng.random() < 0.1
        words.append(word + (rng.choice((". ", ".\n")) if is_sentence_start else " "))
    return "".join(words).strip()


def document(doc_id, text, lang="en", source="web"):
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": text and len(text) or None,
    }


def make_edge_case_documents():
    """Build documents with edge-case and very long texts, shared passages, nulls, and duplicate texts, rows and IDs."""
    rng = random.Random(5)
    passage = generate_prose(rng, 60)
    texts = [generate_prose(rng, rng.choice((3, 12, 40, 150, 400))) for _ in range(120)]
    texts += [
        f"{generate_prose(rng, offset)} {passage} {generate_prose(rng, 50)}"
        for offset in range(0, 40, 3)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        generate_prose(rng, 20_000),
        texts[7],
        texts[7],
        "la " * 300,
        f"{passage}\n{passage}",
    ]
    rows = [
        document(doc_id, text, rng.choice(("en", "en", "fr", None)), rng.choice("aab"))
        for doc_id, text in enumerate(texts)
    ]
    return [
        *rows,
        *rows[10:13],
        document(None, generate_prose(rng, 30)),
        document(None, generate_prose(rng, 31), None, None),
        document(20, generate_prose(rng, 32), source=None),
        document(-(2**63), generate_prose(rng, 33)),
        document(2**63 - 1, generate_prose(rng, 34)),
    ]


def frame(spark, rows, num_partitions=3):
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), DOCUMENTS_SCHEMA)
    ).coalesce(num_partitions)


def create_documents_df(spark, texts):
    return frame(spark, (document(doc_id, text) for doc_id, text in enumerate(texts)))


def write_corpus(output_dir, documents=(), labels=(), embeddings=()):
    schemas = {
        "documents": DOCUMENTS_SCHEMA,
        "labels": pa.schema(
            {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
        ),
        "embeddings": pa.schema(
            {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
        ),
    }
    for (name, schema), rows in zip(schemas.items(), (documents, labels, embeddings)):
        table = pa.Table.from_pylist(list(rows), schema)
        (output_dir / f"{name}.parquet").mkdir()
        for part, start in enumerate(
            range(0, table.num_rows or 1, table.num_rows // 3 + 1)
        ):
            pq.write_table(
                table.slice(start, table.num_rows // 3 + 1),
                output_dir / f"{name}.parquet" / f"{part}.parquet",
            )
    return str(output_dir)


def to_sorted_tuples(rows):
    """Convert rows to sorted tuples for a null-safe multiset comparison."""
    return sorted(map(tuple, rows), key=repr)
