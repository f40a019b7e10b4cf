import bisect
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from airshed.llm import linear_grouping, packing, queries
from tests.llm.made_up import create_documents_df, to_sorted_tuples


@pytest.fixture(scope="module")
def tokenizer_path():
    return queries.resolve_tokenizer_path(queries.PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def validate_and_count_sequences(rows, capacity):
    """Assert that each sequence is contiguous from offset 0 and within capacity, then return the sequence count."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def best_fit_decreasing(lengths, capacity):
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        i = bisect.bisect_left(remaining_capacities, length)
        bisect.insort(
            remaining_capacities,
            (remaining_capacities.pop(i) if i < len(remaining_capacities) else capacity)
            - length,
        )
    return len(remaining_capacities)


@pytest.mark.parametrize(
    "rows, folder", [("awkward", "awkward_corpus"), ("given", "medium_tables")]
)
def test_packs_all_tokens_with_near_optimal_sequence_count(
    spark, request, ids_of, rows, folder
):
    expected = []
    for row in request.getfixturevalue(rows):
        ids = np.array(ids_of(row["text"]), "<u4")
        starts = [0, *range(len(ids) % 2048 or 2048, len(ids), 2048)]
        for piece_index, (start, piece) in enumerate(
            zip(starts, np.split(ids, starts[1:]))
        ):
            expected.append(
                (
                    row["doc_id"],
                    piece_index,
                    start,
                    len(piece),
                    zlib.crc32(piece.tobytes()),
                )
            )
    packed = queries.packed_pieces(spark, request.getfixturevalue(folder)).collect()
    assert to_sorted_tuples(row[:5] for row in packed) == to_sorted_tuples(expected)
    assert (
        validate_and_count_sequences(packed, 2048)
        <= 1.005 * sum(row.length for row in packed) / 2048 + 2
    )


def test_assembled_sequences_preserve_token_ids(spark, tokenizer_path, ids_of):
    rng = random.Random(4)
    fragments = [
        *"ab'sT9.,! \n\t",
        "  ",
        "'ll",
        "é",
        " ",
        " ",
        "\x85",
        "\x1c",
        "中",
        "😀",
        "<|endoftext|>",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(500)
    ] + [" a" * 15, " a" * 16, " a" * 31]
    packed = packing.pack_documents(
        create_documents_df(spark, texts), tokenizer_path, capacity=16
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in packing.assemble_sequences(packed).collect()
    }
    ids_by_doc = defaultdict(list)
    for row in sorted(packed.collect()):
        ids_by_doc[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    assert list(ids_by_doc.values()) == [ids_of(text) for text in texts]


def test_packs_all_pieces_with_skewed_lengths_and_preserves_extra_columns(spark):
    pieces = spark.range(30_000).selectExpr(
        "if(id % 2 = 0, NULL, id) AS doc_id",
        "if(id % 3 > 0, 30, 40) AS length",
        "id rank",
        "0 row",
        "0 AS offset",
    )
    packed = packing.assign_to_sequences(pieces, capacity=100).collect()
    assert sorted(row.rank for row in packed) == list(range(30_000))
    group_size = 30_000 / 256
    assert validate_and_count_sequences(packed, 100) <= 10_000 + group_size


@pytest.mark.parametrize("length", ["0", "101", "int(NULL)"])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="every length"):
        packing.assign_to_sequences(
            spark.range(1).selectExpr("id AS doc_id", f"{length} AS length"),
            capacity=100,
        )


def test_rejects_non_byte_level_tokenizer(cluttered):
    with pytest.raises(ValueError, match="byte-level"):
        packing.tokenize_and_split(
            cluttered, queries.resolve_tokenizer_path("word_bpe_49k.json")
        )


def test_groups_have_equal_cardinality_and_round_up():
    assert linear_grouping.round_up_sizes(
        {90: 1, 80: 3, 70: 1, 60: 4, 50: 1}, groups=4
    ) == {90: 3, 80: 3, 60: 3, 50: 1}
    assert linear_grouping.round_up_sizes({90: 7, 80: 1, 70: 1}, groups=3) == {90: 9}


def test_bin_plan_beats_best_fit_decreasing_on_its_worst_case():
    histogram = {510: 600, 270: 600, 260: 600, 230: 1200}
    assert best_fit_decreasing(Counter(histogram).elements(), 1000) == 1100
    assert (
        sum(bins.count for bins in linear_grouping.plan_bins(histogram, 1000, 0.2, 5))
        == 900
    )


@pytest.mark.parametrize("seed", range(30))
def test_bin_plan_assigns_each_item_exactly_once_at_scale(seed):
    rng = random.Random(seed)
    capacity = rng.choice((1, 7, 64, 300))
    histogram = {
        rng.randint(1, capacity): rng.choice((1, 3, 50, 10**10))
        for _ in range(rng.randrange(1, 60))
    }
    assigned_counts = Counter()
    for count, contents in linear_grouping.plan_bins(
        histogram, capacity, rng.random() / 2, rng.choice((1, 4, 40))
    ):
        assert (
            count > 0
            and 0 < sum(length * copies for length, copies in contents) <= capacity
        )
        for length, copies in contents:
            assigned_counts[length] += count * copies
    assert assigned_counts == histogram
