"""Integration tests for the corpus pipeline and predefined queries. The test secret is fake."""

import hashlib
import re
import zlib

import numpy as np
import pytest

import corpus_pipeline
from tests.helpers import (
    assert_rows,
    get_data_dir,
    make_df,
    get_query_plan,
    collect_dicts,
    collect_rows,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, random_text
from tests.llm.test_credentials import find_strong_spans
from tests.llm.test_repeats import reference_remove_repeats as without_repeats
from tests.llm.test_simhash import SMALL_BROADCAST_CONF, reference_fingerprint
from tests.llm.test_tokens import reference_token_ids
from tickloom.llm import queries
from tickloom.session import session_settings
from tickloom.sources.tables import read_table

BENCHMARK_ITEM = random_text(1_000, 30)


def write_tables(spark, data_dir, rows: list[tuple]) -> str:
    make_documents_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = make_df(spark, [(0, BENCHMARK_ITEM)], "item_id long, text string")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def sample(spark) -> list[tuple]:
    return collect_rows(
        read_table(spark, get_data_dir("sf0.001"), "documents").select("doc_id", "text")
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    boilerplate_rows = [
        (n, f"Menu of the site\n{random_text(n, 40)}", "en", "site")
        for n in range(20, 26)
    ]
    dirty_rows = [
        (30, random_text(20, 40)),
        (31, f"{random_text(31, 40)} {BENCHMARK_ITEM}"),
    ]
    dirty_rows += [(32, f"{random_text(32, 40)} password=made-up")]
    data_dir = write_tables(
        spark, tmp_path, [*EDGE_CASE_ROWS, *boilerplate_rows, *dirty_rows]
    )
    docs = input_df = read_table(spark, data_dir, "documents")
    retained_ids = [-(2**63), None, 6, 7, 7, 10, 32, *range(20, 26)]
    expected_ids = [
        [*retained_ids, 6, 30, 31],
        [*retained_ids, 31],
        retained_ids,
        retained_ids,
    ]
    for (name, stage), ids in zip(corpus_pipeline.STAGES, expected_ids):
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        assert docs.dtypes == input_df.dtypes
        assert_rows(docs.select("doc_id"), [(doc_id,) for doc_id in ids])

    packed_df = corpus_pipeline.run(spark, data_dir)
    assert_rows(
        packed_df.filter("piece = 0").select("doc_id"),
        [(doc_id,) for doc_id in retained_ids],
    )
    expected_texts = {
        20: random_text(20, 40),
        32: f"{random_text(32, 40)} password=[REDACTED]",
    }
    checksums = [
        (n, zlib.crc32(np.array(reference_token_ids(text, 0), "<u4")))
        for n, text in expected_texts.items()
    ]
    assert_rows(
        packed_df.filter("doc_id IN (20, 32)").select("doc_id", "ids_crc32"), checksums
    )


def test_pipeline_handles_empty_first_stage_output(spark, tmp_path):
    assert (
        collect_rows(
            corpus_pipeline.run(spark, write_tables(spark, tmp_path, [(1, None)]))
        )
        == []
    )


def test_near_deduplication_does_not_broadcast_buckets_or_retained_keys(
    spark, tmp_path
):
    docs = spark.range(100_100).selectExpr(
        "id AS doc_id", "string(id % 100000) AS text", "id"
    )
    with session_settings(spark, SMALL_BROADCAST_CONF):
        deduplicated_df = corpus_pipeline.remove_near_duplicates(
            spark, docs, str(tmp_path)
        )
        assert_rows(
            deduplicated_df,
            [(doc_id, str(doc_id), doc_id) for doc_id in range(100_000)],
        )
    assert "isFinalPlan=true" in get_query_plan(deduplicated_df)
    assert not re.search(
        "BroadcastHashJoin .* LeftSemi", get_query_plan(deduplicated_df)
    )


def test_repeated_passage_digests_match_reference(spark, sample):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in without_repeats(sample, 100)
    ]
    assert_rows(queries.repeated_passages(spark, get_data_dir("sf0.001")), expected)


def test_fingerprints_are_formatted_as_unsigned_hex(spark, sample):
    actual_df = queries.near_duplicates(spark, get_data_dir("sf0.001")).drop(
        "component_id"
    )
    assert_rows(
        actual_df,
        [
            (doc_id, f"{reference_fingerprint(text) % 2**64:016x}")
            for doc_id, text in sample
        ],
    )


def test_token_file_checksums_match_reference(spark, sample):
    expected, offset = [], 0
    for doc_id, text in sorted(sample):
        token_ids = np.array(reference_token_ids(text, 2), "<u4")
        expected.append((doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert_rows(queries.token_file_round_trip(spark, get_data_dir("sf0.001")), expected)


def test_secret_span_digests_match_reference(spark, sample):
    expected = []
    for doc_id, text in sample:
        spans = find_strong_spans(text)
        counts = [
            [span[0] for span in spans].count(kind)
            for kind in ("assign", "access", "hex")
        ]
        serialized_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    assert_rows(
        queries.secret_spans(spark, get_data_dir("sf0.001")).drop("spans"), expected
    )


def test_toxicity_precision_and_recall_on_held_out_documents(spark):
    data_dir = get_data_dir("sf0.1")
    held_out_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    rows = collect_dicts(
        held_out_df.join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    true_positives = sum(row["predicted"] and row["toxic"] for row in rows)
    assert true_positives >= 0.9 * max(
        sum(row[column] for row in rows) for column in ("predicted", "toxic")
    )
