"""Near-duplicate detection using SimHash fingerprints and multi-index hashing.

Two fingerprints within Hamming distance d differ by at most d // 2 bits in at least one half. Each
half is therefore indexed, and a fingerprint probes the small Hamming ball around each of its halves
(Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing", 2012). Oversized buckets
are searched recursively on the remaining bits, which bounds the number of candidates per lookup.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import (
    MEBIBYTE,
    split_batches,
    to_bytes_and_offsets,
    sizes_to_offsets,
    concat_ranges,
)
from tickloom.llm.documents import (
    DOC_KEY,
    doc_id,
    key_columns,
    row_struct,
    text_or_empty,
)
from tickloom.plans.components import connected_components
from tickloom.plans.joins import lookup_join, skew_join
from tickloom.plans.workspace import materialize

_SEGMENT_BITS = (32, 16, 8, 4, 2, 1)
_SHINGLE_SEED = 42
_FINGERPRINTS_SCHEMA = "doc_rank long, doc_version long, doc_id long, fingerprint long"

# The root and group lookup tables grow with the corpus and are held in memory at the same time,
# each as a hash table several times its raw size.
_LOOKUP_BROADCAST_BYTES = 4 * MEBIBYTE


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_limit: int = 256,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within `max_distance` bits.

    For each document, return `DOC_KEY`, `doc_id`, `fingerprint`, `component_id` (the minimum id in
    its group) and `is_first`, which is true for exactly one document with that id per group.
    `bucket_limit` only controls when a bucket is split and never affects the result.

    Null, empty and blank texts have fingerprint zero and are linked like any other. Duplicate rows
    count as one document and produce one row. Null ids sort last, so `component_id` is null only if
    every id in the group is null.
    """
    if shingle_words < 1 or max_distance < 0 or bucket_limit < 2:
        raise ValueError(
            "Expected shingle_words >= 1, max_distance >= 0 and bucket_limit >= 2"
        )
    fingerprints = materialize(
        compute_fingerprints(docs, shingle_words), "fingerprints"
    )
    edges = link_fingerprints(
        fingerprints.select("fingerprint").distinct(), max_distance, bucket_limit
    )
    roots = connected_components(edges).toDF("fingerprint", "root")
    members = lookup_join(
        fingerprints, roots, ["fingerprint"], "left", _LOOKUP_BROADCAST_BYTES
    )
    members = members.withColumn("root", F.coalesce("root", "fingerprint"))
    member = F.struct(*DOC_KEY, "doc_id")
    groups = members.groupBy("root").agg(
        F.min(member).alias("first"), F.count("*").alias("size")
    )
    representatives = materialize(groups.filter("size > 1").drop("size"), "groups")
    representative = F.coalesce("first", member)
    return lookup_join(
        members, representatives, ["root"], "left", _LOOKUP_BROADCAST_BYTES
    ).select(
        *DOC_KEY,
        "doc_id",
        "fingerprint",
        representative["doc_id"].alias("component_id"),
        (representative == member).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the minimum id in each near-duplicate group, preserving all columns.

    Among rows with the same id and text, keep the one whose JSON representation sorts first.
    """
    representatives = group_near_duplicates(docs, shingle_words, max_distance).filter(
        "is_first"
    )
    rows = docs.select(*key_columns(), row_struct())
    tie_breaker = F.to_json(F.col("row").dropFields("text"))
    deduplicated = rows.groupBy(*DOC_KEY).agg(F.min_by("row", tie_breaker).alias("row"))
    # Most documents are their group's representative, so a broadcast would collect nearly all keys.
    return deduplicated.join(
        representatives.hint("merge"), DOC_KEY, "left_semi"
    ).select("row.*")


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return `DOC_KEY`, `doc_id` and the 64-bit SimHash `fingerprint` of each document.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes (seed 42). A shingle
    is `shingle_words` consecutive words, ASCII-lowercased and joined by spaces. A text with fewer
    words forms a single shingle.
    """

    def add_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "text", MEBIBYTE // 4):
            fingerprints = _bitwise_majority(
                *_hash_shingles(chunk["text"], shingle_words)
            )
            yield chunk.drop_columns("text").append_column(
                "fingerprint", pa.array(fingerprints)
            )

    texts = docs.select(*key_columns(), doc_id(), text_or_empty())
    return texts.mapInArrow(add_fingerprints, _FINGERPRINTS_SCHEMA).distinct()


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes and the shingle count per text. A blank text has one zero hash.

    Each word is followed by a single space, so every shingle is a slice of one shared buffer.
    """
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(texts)))
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    data, offsets = to_bytes_and_offsets(
        pc.binary_join_element_wise(words.flatten(), empty, space)
    )
    n_words = words.value_lengths().to_numpy()
    widths = np.minimum(n_words, shingle_words)
    counts = n_words - widths + 1
    first_word_idx = concat_ranges(sizes_to_offsets(n_words)[:-1], counts)
    starts = offsets[first_word_idx]
    ends = offsets[first_word_idx + np.repeat(widths, counts)] - 1
    buffer = data.tobytes()
    digest = xxhash.xxh64_intdigest
    hashes = (
        digest(buffer[start:end], _SHINGLE_SEED)
        for start, end in zip(starts.data, ends.data)
    )
    return (
        np.fromiter(hashes, np.uint64, len(first_word_idx)).view(np.int64)
        * (ends > starts),
        counts,
    )


def _bitwise_majority(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    fingerprints = np.zeros(len(counts), np.int64)
    starts = sizes_to_offsets(counts)[:-1]
    for bit in range(64):
        bit_counts = np.add.reduceat(hashes >> bit & 1, starts)
        fingerprints |= (bit_counts * 2 > counts).astype(np.int64) << bit
    return fingerprints


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, bucket_limit: int
) -> DataFrame:
    """Given distinct fingerprints, return enough edges to connect all pairs within `max_distance`."""
    probes = fingerprints.select(
        "fingerprint",
        F.lit(0).alias("bucket"),
        F.col("fingerprint").alias("free_bits"),
        F.lit(0).alias("flipped"),
    )
    candidates = []
    for width in _SEGMENT_BITS:
        entries = _enumerate_hamming_balls(probes.filter("flipped = 0"), width, 0)
        # Spark's size estimates ignore that each fingerprint explodes into many rows on both sides
        # of this join. Without the hint it would broadcast a side far above the threshold.
        buckets = _collect_buckets(entries, bucket_limit).hint("merge")
        matches = skew_join(
            _enumerate_hamming_balls(probes, width, max_distance), buckets, ["bucket"]
        )
        matches = materialize(
            matches.filter("entries <> array(fingerprint)"), "candidates"
        )
        candidates.append(
            matches.filter("size(entries) > 0").select("fingerprint", "entries")
        )
        probes = matches.filter("size(entries) = 0")
        if probes.isEmpty():
            break
    verify = partial(_verify_candidates, max_distance=max_distance)
    edges = reduce(DataFrame.union, candidates).mapInArrow(
        verify, "node long, root long"
    )
    return materialize(edges, "links")


def _enumerate_hamming_balls(
    probes: DataFrame, width: int, max_distance: int
) -> DataFrame:
    """Split each probe's free bits in half and emit the buckets within each half's search radius."""
    low = F.col("free_bits").bitwiseAND(2**width - 1)
    high = F.shiftrightunsigned("free_bits", width)
    flip_masks = [
        sum(1 << bit for bit in bits)
        for radius in range(max_distance // 2 + 1)
        for bits in combinations(range(width), radius)
    ]
    halves = probes.select(
        "*", F.posexplode(F.array(low, high)).alias("side", "segment")
    )
    hamming_balls = halves.select(
        "*", F.explode(F.lit(np.array(flip_masks, np.int64))).alias("flip")
    )
    radius = F.bit_count("flip")
    probe_segment = F.col("segment").bitwiseXOR(F.col("flip"))
    within_radius = radius * 2 <= max_distance - F.col("flipped")
    # Lookups between entries of the same bucket are symmetric, so only the larger needs to probe.
    should_probe = (F.col("flipped") > 0) | (probe_segment <= F.col("segment"))
    return hamming_balls.filter(within_radius & should_probe).select(
        "fingerprint",
        F.xxhash64("bucket", "side", probe_segment).alias("bucket"),
        F.when(F.col("side") == 0, high).otherwise(low).alias("free_bits"),
        (F.col("flipped") + radius).alias("flipped"),
    )


def _collect_buckets(entries: DataFrame, bucket_limit: int) -> DataFrame:
    """Collect each bucket's fingerprints into `entries`, left empty for oversized buckets."""
    oversized = entries.groupBy("bucket").count().filter(F.col("count") > bucket_limit)
    fingerprint_list = F.collect_list(
        F.when(F.col("count").isNull(), F.col("fingerprint"))
    )
    flagged = skew_join(entries, oversized, ["bucket"], "left")
    return flagged.groupBy("bucket").agg(fingerprint_list.alias("entries"))


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Filter pairs by full Hamming distance and reduce each batch to one edge per fingerprint."""
    for batch in batches:
        candidates = batch["entries"].flatten().to_numpy()
        probes = np.repeat(
            batch["fingerprint"].to_numpy(), batch["entries"].value_lengths()
        )
        is_match = (
            np.bitwise_count((candidates ^ probes).view(np.uint64)) <= max_distance
        )
        nodes, endpoints = np.unique(
            [candidates[is_match], probes[is_match]], return_inverse=True
        )
        roots = nodes[_connected_components(len(nodes), *endpoints.reshape(2, -1))]
        yield pa.record_batch(
            {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
        )


def _connected_components(size: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    root = np.arange(size)
    while ((src_root := root[src]) != (dst_root := root[dst])).any():
        np.minimum.at(
            root, np.maximum(src_root, dst_root), np.minimum(src_root, dst_root)
        )
        while (root != root[root]).any():
            root = root[root]
    return root
