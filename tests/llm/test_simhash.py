import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from airshed.llm import hamming_index, queries
from airshed.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.made_up import (
    document,
    frame,
    to_sorted_tuples,
    lower_ascii,
    generate_prose,
    split_words,
)


def compute_reference_fingerprint(text):
    words = split_words(lower_ascii(text))
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def generate_clustered_fingerprints(rng, count):
    """Generate clusters of signed fingerprints by repeatedly flipping a few bits, starting from random values."""
    fingerprints = [0, -1]
    while len(fingerprints) < count:
        flip_mask = sum({1 << rng.randrange(64) for _ in range(rng.randrange(1, 6))})
        unsigned = (
            rng.getrandbits(64)
            if rng.random() < 0.05
            else (rng.choice(fingerprints) % 2**64) ^ flip_mask
        )
        fingerprints.append(unsigned - 2**64 * (unsigned >> 63))
    return sorted(set(fingerprints))


@pytest.mark.parametrize(
    "rows, folder", [("awkward", "awkward_corpus"), ("given", "medium_tables")]
)
def test_query_matches_brute_force(spark, request, rows, folder):
    fingerprints = [
        (row["doc_id"], compute_reference_fingerprint(row["text"]))
        for row in request.getfixturevalue(rows)
    ]
    distinct_values = {value for _, value in fingerprints}
    components = find_connected_components(
        distinct_values, find_near_duplicate_pairs(distinct_values, 3)
    )

    def get_min_doc_id(value):
        return min(
            (
                doc_id
                for doc_id, other in fingerprints
                if other in components[value] and doc_id is not None
            ),
            default=None,
        )

    expected = [
        (doc_id, f"{value:016x}", get_min_doc_id(value))
        for doc_id, value in fingerprints
    ]
    assert to_sorted_tuples(
        queries.simhash_groups(spark, request.getfixturevalue(folder)).collect()
    ) == to_sorted_tuples(expected)


@pytest.mark.parametrize(
    "distance, blocks, page_size",
    [(0, 1, 50), (2, 1, 7), (3, 1, 16), (3, 2, 8192), (3, 3, 40)],
)
def test_spanning_edges_preserve_components_across_page_sizes_and_prefixes(
    spark, distance, blocks, page_size
):
    fingerprints = generate_clustered_fingerprints(random.Random(distance), 600)
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    edges = hamming_index.find_spanning_edges(
        fingerprints_df, hamming_index.Layouts(distance, blocks), page_size
    ).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


def test_prefix_length_grows_with_corpus_size():
    lengths = [
        hamming_index.Layouts.suited_to(count, 3, 8192).prefix_bits
        for count in (0, 10**9, 10**11)
    ]
    assert lengths == [16, 24, 30]


def test_root_to_leaf_path_stores_each_bit_once_and_search_is_exact():
    fingerprints = np.array(
        generate_clustered_fingerprints(random.Random(1), 300)
    ).view(np.uint64)
    levels = hamming_index.build_levels(fingerprints)
    path = [(masks[0], patterns[0]) for masks, patterns in levels]
    assert sum(int(mask) for mask, _ in path) == 2**64 - 1
    assert sum(int(pattern) for _, pattern in path) == fingerprints[0]

    differences = fingerprints[:, None] ^ fingerprints
    expected = np.nonzero(
        (np.bitwise_count(differences) <= 3) & (differences >> 48 == 0)
    )
    assert sorted(zip(*hamming_index.search(levels, fingerprints, 3, 16))) == sorted(
        zip(*expected)
    )


def test_keeps_one_row_per_near_duplicate_group(spark):
    rng = random.Random(2)
    text_a, text_b, text_c, text_d = (generate_prose(rng, 3000) for _ in range(4))
    rows = [
        document(5, text_a),
        document(3, text_a + " more"),
        document(None, text_a),
        *[document(9, text_b)] * 50,
    ]
    rows += [
        document(9, text_c),
        document(None, text_d),
        document(12, None),
        document(11, " "),
    ]
    deduplicated = (
        drop_near_duplicates(frame(spark, rows)).select("doc_id", "text").collect()
    )
    assert to_sorted_tuples(deduplicated) == to_sorted_tuples(
        [(3, text_a + " more"), (9, text_b), (9, text_c), (None, text_d), (11, " ")]
    )


def test_extra_columns_are_preserved_or_ignored(cluttered):
    assert to_sorted_tuples(
        drop_near_duplicates(cluttered).collect()
    ) == to_sorted_tuples(cluttered.collect())
    assert (
        near_duplicate_groups(cluttered).filter("component_id = doc_id").count() == 30
    )
