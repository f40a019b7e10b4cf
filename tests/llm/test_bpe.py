import random
import time

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airshed.llm import bpe, queries
from airshed.llm.segments import SPLIT_PATTERN
from tests.llm.made_up import create_documents_df, to_sorted_tuples, sha256

SINGLE_BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def ranks():
    return bpe.load_ranks(queries.resolve_tokenizer_path(queries.MULTILINGUAL_RANKS))


@pytest.fixture(scope="module")
def ids_of(ranks):
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.mark.parametrize(
    "rows, folder", [("awkward", "awkward_corpus"), ("given", "medium_tables")]
)
def test_query_matches_tiktoken_and_round_trips(spark, request, ids_of, rows, folder):
    expected = []
    for row in request.getfixturevalue(rows):
        ids = ids_of(row["text"] or "")
        expected.append(
            (
                row["doc_id"],
                len(ids),
                sha256(",".join(map(str, ids))),
                sha256(row["text"] or ""),
            )
        )
    assert to_sorted_tuples(
        queries.token_round_trip(spark, request.getfixturevalue(folder)).collect()
    ) == to_sorted_tuples(expected)


def test_round_trips_mixed_characters_and_long_pieces(spark, ranks, ids_of):
    rng = random.Random(6)
    fragments = [
        *"ab'sT9.,! \n\t\v",
        "  ",
        "'ll",
        "é",
        " ",
        " ",
        " ",
        "　",
        "\x85",
        "\x1c",
        "中",
        "😀",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(2000)]
    texts += [
        "a's ".join(chr(rng.randrange(0xE000, 0x34000)) + "'s" for _ in range(20))
        for _ in range(300)
    ]
    texts += [
        "".join(rng.choices(alphabet, k=20_001))
        for alphabet in ("a", "ab", "theing", "0", " ", "=-", "的是")
    ]
    encoded = bpe.encode_documents(create_documents_df(spark, texts), ranks)
    rows = sorted(bpe.decode_documents(encoded, ranks).collect())
    assert [row.ids for row in rows] == [ids_of(text) for text in texts]
    assert [bytes(row.decoded).decode() for row in rows] == texts


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", max_size=60),
    st.integers(1, 4),
)
def test_tree_codec_matches_sequential_merge_for_any_vocabulary(
    tokens, text, leaf_bytes
):
    ranks = SINGLE_BYTE_VOCAB | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    codec = bpe.TreeCodec(ranks, leaf_bytes=leaf_bytes)
    assert codec.reduce(text.encode()) == bpe.merge(ranks, text.encode())


@pytest.mark.parametrize("direction", [1, -1])
def test_boundary_merge_can_cascade_through_entire_segment(direction):
    text = bytes(range(40))
    ranks = SINGLE_BYTE_VOCAB | {
        text[i : i + 2]: 300 + direction * i for i in range(39)
    }
    left, right, expected = (
        bpe.merge(ranks, part) for part in (text[:direction], text[direction:], text)
    )
    assert bpe.TreeCodec(ranks).join(left, right) == expected
    assert set(expected).isdisjoint(left + right)


@pytest.mark.parametrize("character", "a- ")
def test_encodes_long_run_in_subquadratic_time(ranks, character):
    codec = bpe.TreeCodec(ranks)
    piece = character.encode() * 200_003
    start_time = time.process_time()
    assert codec.decode(codec.reduce(piece)) == piece
    assert time.process_time() - start_time < 15


def test_invalid_token_ids_decode_to_null(spark):
    ids = spark.createDataFrame(
        [([104, 105],), ([],), (None,), ([104, None],), ([256],), ([-1],)],
        "ids array<int>",
    )
    assert [
        row.decoded for row in bpe.decode_documents(ids, SINGLE_BYTE_VOCAB).collect()
    ] == [b"hi", b"", *[None] * 4]


def test_preserves_extra_columns_without_shuffle(cluttered):
    encoded = bpe.encode_documents(
        cluttered.withColumn("text", F.lit("hi")), SINGLE_BYTE_VOCAB
    )
    assert "Exchange" not in encoded._jdf.queryExecution().executedPlan().toString()
    assert (encoded.first().ids, encoded.first()["with.dot"]) == ([104, 105], "extra")


def test_rejects_vocabulary_missing_single_byte_tokens(cluttered):
    with pytest.raises(ValueError, match="every single byte"):
        bpe.encode_documents(cluttered, {b"a": 0})
