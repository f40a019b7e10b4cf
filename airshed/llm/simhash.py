"""Near-duplicate document detection using SimHash fingerprints (Charikar, 2002)."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.batches import map_texts
from airshed.llm.hamming_index import Layouts, find_spanning_edges
from airshed.llm.storing import content_key, store, materialize_with_row_ids
from airshed.operators.components import connected_components
from airshed.operators.slices import RangeSlices

_SEED = 42
_SHINGLE_BATCH_SIZE = 65_535


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash: the bits set in over half of the XXH64 hashes of its ASCII-lowercased word shingles.

    A text with fewer than `shingle_words` words is a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.frombuffer(
        b"".join(map(xxhash.xxh64_digest, shingles, repeat(_SEED))), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(">i8")[0])


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    page_size: int = 8192,
) -> DataFrame:
    """Return each row's `doc_id`, the signed `fingerprint` of its full text, and its group's `component_id`.

    Documents are linked if the Hamming distance between their fingerprints is at most `max_distance`. A group is a
    connected component, identified by its smallest id, which is null only if all its ids are null. Null and empty
    texts have fingerprint 0 and are linked like any other. Duplicate rows are preserved and other columns are ignored.
    """
    fingerprints = _fingerprints(docs.select("doc_id", "text"), shingle_words)
    components = _with_components(fingerprints, "doc_id", max_distance, page_size)
    component_ids = components.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    labelled = RangeSlices(components, ["component"], ["fingerprint"]).join(
        components, component_ids.hint("merge")
    )
    lookup = labelled.select("fingerprint", "component_id").hint("merge")
    return (
        RangeSlices(fingerprints, ["fingerprint"], ["row"])
        .join(fingerprints, lookup)
        .select("doc_id", "fingerprint", "component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    page_size: int = 8192,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each of the `near_duplicate_groups`.

    The row with the smallest id is kept, with nulls last. Ties are broken by a digest of the text.
    """
    key = content_key("doc_id", "text").alias("key")
    fingerprints = _fingerprints(docs.select("doc_id", key, "text"), shingle_words)
    fingerprints = fingerprints.withColumn(
        "first", F.struct(F.isnull("doc_id").alias("lacks_id"), "doc_id", "key")
    )
    components = _with_components(fingerprints, "first", max_distance, page_size)
    canonical_keys = components.groupBy("component").agg(
        F.min("first")["key"].alias("key")
    )
    unique_docs = docs.select(key, F.struct("*").alias("document")).dropDuplicates(
        ["key"]
    )
    return unique_docs.join(canonical_keys.hint("merge"), "key", "semi").select(
        "document.*"
    )


def _fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    def fingerprint_batch(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                [fingerprint(text, shingle_words) for text in texts.to_pylist()],
                pa.int64(),
            )
        ]

    return materialize_with_row_ids(
        map_texts(docs, "fingerprint bigint", lambda: fingerprint_batch), "row"
    )


def _with_components(
    fingerprints: DataFrame, min_col: str, max_distance: int, page_size: int
) -> DataFrame:
    """Return one row per distinct fingerprint, with its `component` and the minimum of `min_col`."""
    distinct = store(
        fingerprints.groupBy("fingerprint").agg(F.min(min_col).alias(min_col))
    )
    layouts = Layouts.suited_to(distinct.count(), max_distance, page_size)
    components = connected_components(
        find_spanning_edges(distinct, layouts, page_size), scope=[]
    )
    labelled = distinct.join(
        components.withColumnRenamed("node", "fingerprint").hint("merge"),
        "fingerprint",
        "left",
    )
    return store(
        labelled.withColumn("component", F.coalesce("component", "fingerprint"))
    )
