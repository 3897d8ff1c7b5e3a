"""Test SimHash fingerprints and near-duplicate groups against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.helpers import assert_rows, make_df, get_query_plan, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, random_text
from tickloom.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    group_near_duplicates,
)
from tickloom.session import session_settings

# The broadcast size limit allows for one memory page, which takes up to 64 MiB even with few rows.
SMALL_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "10m",
    "spark.sql.maxBroadcastTableSize": "96m",
}


def signed(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return signed(
        sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )
    )


def groups(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def find_near_duplicate_pairs(fingerprints, max_distance: int = 3) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_groups_match_pairwise_reference(spark):
    article = random_text(1, 600)
    edited_rows = [
        (100 + n, article.replace(article.split()[n], "Edited", 1)) for n in range(25)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *edited_rows,
        (50, article),
        (51, article.upper()),
        (52, "a b"),
        (53, "a B c d"),
    ]
    fingerprints = {row: reference_fingerprint(row[1]) for row in rows}
    components = groups(
        fingerprints.values(), find_near_duplicate_pairs(fingerprints.values())
    )
    expected = []
    for (doc_id, _), fingerprint in fingerprints.items():
        member_ids = {
            row[0] for row in rows if fingerprints[row] in components[fingerprint]
        } - {None}
        expected.append((doc_id, fingerprint, min(member_ids, default=None)))
    grouped_df = group_near_duplicates(make_documents_df(spark, rows))
    assert_rows(grouped_df.select("doc_id", "fingerprint", "component_id"), expected)
    assert (
        len(
            {
                fingerprint
                for _, fingerprint, component_id in expected
                if component_id == 50
            }
        )
        > 3
    )


@pytest.mark.parametrize("distance, bucket_limit", [(3, 256), (3, 3), (4, 20), (1, 2)])
def test_bucket_splitting_preserves_connected_components(spark, distance, bucket_limit):
    rng, fingerprints = random.Random(distance), set()
    for bits in (64, 64, 64, 32, 18):
        cluster = [rng.getrandbits(64)]
        for _ in range(90):
            flip_positions = rng.sample(
                range(bits), rng.choice([distance, distance, distance + 1])
            )
            cluster.append(
                rng.choice(cluster) ^ sum(1 << bit for bit in flip_positions)
            )
        fingerprints |= set(map(signed, cluster))
    fingerprints_df = make_df(
        spark, [(bits,) for bits in fingerprints], "fingerprint long"
    )
    edges = collect_rows(link_fingerprints(fingerprints_df, distance, bucket_limit))
    assert groups(fingerprints, edges) == groups(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


def test_grouping_many_documents_avoids_large_broadcast(spark):
    docs_df = spark.range(100_100).selectExpr(
        "id AS doc_id", "string(id % 100000) AS text"
    )
    with session_settings(spark, SMALL_BROADCAST_CONF):
        grouped_df = group_near_duplicates(docs_df).select("doc_id", "component_id")
        assert_rows(
            grouped_df, [(doc_id, doc_id % 100_000) for doc_id in range(100_100)]
        )


def test_large_group_lookup_uses_sort_merge_join(spark):
    docs_df = spark.range(180_000).selectExpr(
        "id AS doc_id", "string(id % 90000) AS text"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        grouped_df = group_near_duplicates(docs_df).select(
            "doc_id", "component_id", "is_first"
        )
        assert_rows(grouped_df, [(n, n % 90_000, n < 90_000) for n in range(180_000)])
    assert re.search(r"SortMergeJoin \[root#", get_query_plan(grouped_df))


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    duplicates = [(doc_id, random_text(1, 50), "en") for doc_id in range(9, 300)]
    rows = [
        *duplicates,
        (9, random_text(1, 50), "de"),
        (None, random_text(2, 50), "fr"),
        (3, None),
        (4, ""),
    ]
    docs_df = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows(
        deduplicated_df.select("doc_id", "lang"), [(9, "de"), (None, "fr"), (3, None)]
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(group_near_duplicates(make_documents_df(spark, []))) == []
