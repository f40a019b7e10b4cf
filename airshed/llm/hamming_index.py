"""Hamming-distance matching of 64-bit fingerprints using a Gray-order hierarchical index (Tang et al., 2015).

Fingerprints that are adjacent in Gray order share many bits. Each index node covers a contiguous run of them and
stores, as a mask and a pattern, the common bits not already stored by an ancestor. A search accumulates the Hamming
distance as it descends and prunes a subtree once the maximum distance is exceeded.

To distribute the work, the bits are split into more blocks than the maximum distance, so matching fingerprints have
some identical blocks. There is one index per combination of such blocks, built over permuted *codes* with those blocks
as a *prefix* that must match exactly. Larger datasets use longer prefixes. Spark sorts each index and splits it into
*pages* of bounded size. When a skewed prefix spans several pages, their root nodes determine which pairs to compare.
"""

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.batches import rebatch, iter_rows
from airshed.llm.storing import materialize_with_row_ids

_FANOUT = 4
_SEARCH_BATCH_SIZE = 256
_MAX_PREFIX_BLOCKS = 3
_PAGE_SCHEMA = "layout bigint, prefix bigint, mask bigint, pattern bigint, codes binary"


class Layouts:
    """Block permutations, one per index. Block 0 is the most significant, and leftover bits stay least significant."""

    def __init__(self, max_distance: int, prefix_blocks: int):
        if not 0 <= max_distance <= 64 - _MAX_PREFIX_BLOCKS:
            raise ValueError(
                f"max_distance must be between 0 and {64 - _MAX_PREFIX_BLOCKS}"
            )
        blocks = range(max_distance + prefix_blocks)
        prefixes = itertools.combinations(blocks, prefix_blocks)
        self._orders = [
            (*prefix, *(block for block in blocks if block not in prefix))
            for prefix in prefixes
        ]
        self._width = 64 // len(blocks)
        self.max_distance, self.prefix_bits = max_distance, prefix_blocks * self._width

    @staticmethod
    def suited_to(n_fingerprints: int, max_distance: int, page_size: int) -> "Layouts":
        """Choose the fewest indexes for which an average prefix fills at most a tenth of a page."""
        for prefix_blocks in range(1, _MAX_PREFIX_BLOCKS + 1):
            layouts = Layouts(max_distance, prefix_blocks)
            if 10 * n_fingerprints >> layouts.prefix_bits <= page_size:
                break
        return layouts

    def codes(self, fingerprint: Column) -> Column:
        """Return an array column with the fingerprint's permuted code for each layout."""

        def get_block(index: int) -> Column:
            return F.shiftrightunsigned(
                F.shiftleft(fingerprint, index * self._width), 64 - self._width
            )

        def permute_blocks(order: tuple[int, ...]) -> Column:
            xor_masks = (
                F.shiftleft(get_block(dst).bitwiseXOR(get_block(src)), self._shift(dst))
                for dst, src in enumerate(order)
            )
            return functools.reduce(
                lambda acc, mask: acc.bitwiseXOR(mask), xor_masks, fingerprint
            )

        return F.array(*map(permute_blocks, self._orders))

    def fingerprints(self, codes: np.ndarray, layout: int) -> np.ndarray:
        """Invert a layout's permutation to recover signed fingerprints from unsigned codes."""
        order = self._orders[layout]
        restored = codes & (1 << self._shift(len(order) - 1)) - 1
        for src, dst in enumerate(order):
            restored |= (
                codes >> self._shift(src) & (1 << self._width) - 1
            ) << self._shift(dst)
        return restored.view(np.int64)

    def _shift(self, block: int) -> int:
        return 64 - (block + 1) * self._width


def find_spanning_edges(
    fingerprints_df: DataFrame, layouts: Layouts, page_size: int
) -> DataFrame:
    """Return edges (`node`, `other`) over distinct `fingerprint` values, with the same connectivity as all matches.

    Each task reduces its matching pairs to one edge per fingerprint, so output stays linear even for dense clusters.
    """

    def split_into_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, page_size):
            layout_ids = batch["layout"].to_numpy()
            codes = batch["code"].to_numpy()
            for layout in np.unique(layout_ids):
                yield from _build_pages(
                    int(layout), codes[layout_ids == layout], layouts.prefix_bits
                )

    def search_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for page_pair in iter_rows(batches):
            yield _search_page(layouts, **page_pair)

    pages_df = materialize_with_row_ids(
        _sort_by_gray_code(fingerprints_df, layouts).mapInArrow(
            split_into_pages, _PAGE_SCHEMA
        ),
        "page",
    )
    self_pairs_df = pages_df.select(
        "layout", "codes", F.lit(None).cast("binary").alias("visitors")
    )
    return self_pairs_df.unionByName(
        _candidate_page_pairs(pages_df, layouts.max_distance)
    ).mapInArrow(search_pages, "node bigint, other bigint")


def _sort_by_gray_code(fingerprints_df: DataFrame, layouts: Layouts) -> DataFrame:
    codes_df = fingerprints_df.select(
        F.posexplode(layouts.codes(F.col("fingerprint"))).alias("layout", "code")
    )
    codes_df = codes_df.withColumn("rank", F.col("code"))
    for shift in (1, 2, 4, 8, 16, 32):
        codes_df = codes_df.withColumn(
            "rank", F.expr(f"rank ^ shiftrightunsigned(rank, {shift})")
        )
    return (
        codes_df.repartitionByRange("layout", "rank")
        .sortWithinPartitions("layout", "rank")
        .drop("rank")
    )


def _build_pages(
    layout: int, codes: np.ndarray, prefix_bits: int
) -> Iterator[pa.RecordBatch]:
    """Split sorted codes into pages. The first and last `prefix` may span batches, so each gets its own page."""
    prefixes = codes >> (64 - prefix_bits)
    is_first = prefixes == prefixes[0]
    is_last = prefixes == prefixes[-1]
    for prefix, in_page in (
        (prefixes[0], is_first),
        (None, ~is_first & ~is_last),
        (prefixes[-1], is_last & ~is_first),
    ):
        if in_page.any():
            common_ones = np.bitwise_and.reduce(codes[in_page])
            any_ones = np.bitwise_or.reduce(codes[in_page])
            page = {
                "layout": [layout],
                "prefix": pa.array([prefix], pa.int64()),
                "mask": [common_ones | ~any_ones],
                "pattern": [common_ones],
                "codes": [codes[in_page].tobytes()],
            }
            yield pa.record_batch(page)


def _candidate_page_pairs(pages_df: DataFrame, max_distance: int) -> DataFrame:
    """Return same-prefix page pairs, as `codes` and `visitors`, whose common bits do not rule out a match."""
    roots_df = pages_df.filter("prefix IS NOT NULL").drop("codes")
    candidate_condition = f"a.page < b.page AND bit_count((a.pattern ^ b.pattern) & a.mask & b.mask) <= {max_distance}"
    return (
        roots_df.alias("a")
        .join(roots_df.alias("b").hint("merge"), ["layout", "prefix"])
        .filter(candidate_condition)
        .selectExpr("a.page", "b.page AS visiting")
        .join(
            pages_df.selectExpr("page AS visiting", "codes AS visitors").hint("merge"),
            "visiting",
        )
        .join(pages_df.hint("merge"), "page")
        .select("layout", "codes", "visitors")
    )


def _search_page(
    layouts: Layouts, layout: int, codes: bytes, visitors: bytes | None
) -> pa.RecordBatch:
    """Query a page's index with another page's codes (`visitors`), or with its own codes if none are given."""
    all_codes = np.frombuffer(codes + (visitors or b""), np.uint64)
    n_indexed = len(codes) // all_codes.itemsize
    levels = build_levels(all_codes[:n_indexed])
    roots = np.arange(len(all_codes))
    for start in range(
        n_indexed if visitors else 0, len(all_codes), _SEARCH_BATCH_SIZE
    ):
        queries = all_codes[start : start + _SEARCH_BATCH_SIZE]
        query_indices, match_indices = search(
            levels, queries, layouts.max_distance, layouts.prefix_bits
        )
        roots = _union_components(roots, query_indices + start, match_indices)
    fingerprints = layouts.fingerprints(all_codes, layout)
    is_non_root = roots != np.arange(len(all_codes))
    return pa.record_batch(
        {"node": fingerprints[is_non_root], "other": fingerprints[roots[is_non_root]]}
    )


def build_levels(codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Build the index over sorted `codes`, returning each level's masks and patterns from the root to the leaves."""
    ones, zeros, levels = codes, ~codes, []
    while len(ones) > 1:
        starts = np.arange(0, len(ones), _FANOUT)
        parent_ones = np.bitwise_and.reduceat(ones, starts)
        parent_zeros = np.bitwise_and.reduceat(zeros, starts)
        parent_masks = np.repeat(parent_ones | parent_zeros, _FANOUT)[: len(ones)]
        levels.append(((ones | zeros) & ~parent_masks, ones & ~parent_masks))
        ones, zeros = parent_ones, parent_zeros
    return [(ones | zeros, ones), *reversed(levels)]


def search(
    levels: list[tuple[np.ndarray, np.ndarray]],
    queries: np.ndarray,
    max_distance: int,
    prefix_bits: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and leaf indices of all pairs within `max_distance` whose first `prefix_bits` are equal."""
    query = np.arange(len(queries))
    node = np.zeros_like(query)
    distance = np.zeros(len(queries), np.uint8)
    for masks, patterns in levels:
        node = (node[:, None] * _FANOUT + np.arange(_FANOUT)).ravel()
        exists = node < len(masks)
        node = node[exists]
        query = np.repeat(query, _FANOUT)[exists]
        distance = np.repeat(distance, _FANOUT)[exists]
        diff_bits = (queries[query] ^ patterns[node]) & masks[node]
        distance += np.bitwise_count(diff_bits)
        is_candidate = (distance <= max_distance) & (
            diff_bits >> (64 - prefix_bits) == 0
        )
        node = node[is_candidate]
        query = query[is_candidate]
        distance = distance[is_candidate]
    return query, node


def _union_components(
    parents: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union each `left`/`right` pair, compressing paths so every node points to its component's smallest index."""
    while (is_disjoint := parents[left] != parents[right]).any():
        left = parents[left[is_disjoint]]
        right = parents[right[is_disjoint]]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
    return parents
