"""Test packing plans against bounds and known optima, and sequences against source documents."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.brute_force import group_by
from tests.helpers import assert_rows, collect_dicts, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, random_text
from tests.llm.test_tokens import reference_token_ids
from tickloom.llm.configurations import plan_packing, solve_relaxation
from tickloom.llm.packing import assemble_sequences, pack_documents
from tickloom.llm.queries import default_tokenizer


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 50), st.integers(1, 9) | st.integers(1, 10**12)))
def test_plan_packs_every_chunk_exactly_once(histogram):
    packed_counts = Counter()
    for configuration, count in plan_packing(histogram, 50).items():
        assert (
            count > 0
            and 0 < sum(length * copies for length, copies in configuration) <= 50
        )
        for length, copies in configuration:
            packed_counts[length] += copies * count
    assert packed_counts == histogram


def test_plan_outperforms_best_fit_decreasing():
    # Best-fit decreasing needs 11,000 sequences for this histogram.
    histogram = {51: 6_000, 27: 6_000, 26: 6_000, 23: 12_000}
    assert sum(plan_packing(histogram, 100).values()) <= 9_005


@pytest.mark.parametrize("pieces", [500, 300_000])
def test_packing_is_near_optimal_for_typical_lengths(pieces):
    lengths = np.random.default_rng(0).lognormal(5, 1, pieces).astype(int) % 512 + 1
    histogram = Counter(lengths.tolist())
    lower_bound = lengths.sum() / 512
    assert (
        lower_bound - 1e-6
        <= sum(solve_relaxation(histogram, 512).values())
        <= 1.01 * lower_bound
    )
    assert (
        sum(plan_packing(histogram, 512).values()) <= math.ceil(1.001 * lower_bound) + 1
    )


def test_splits_only_oversized_documents_and_packs_contiguously(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + n, random_text(n, n % 70)) for n in range(200)),
        *[(99, "same")] * 150,
    ]
    rows += [(20 + size, " a" * size) for size in (126, 127, 128, 255)]
    expected = []
    for doc_id, text in rows:
        token_ids = np.array(reference_token_ids(text, 0), "<u4")
        for chunk_index, end in enumerate(
            range((len(token_ids) - 1) % 128 + 1, len(token_ids) + 1, 128)
        ):
            chunk_tokens = token_ids[max(end - 128, 0) : end]
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    end - len(chunk_tokens),
                    len(chunk_tokens),
                    zlib.crc32(chunk_tokens),
                )
            )
    packed_df = pack_documents(
        make_documents_df(spark, rows), default_tokenizer(), 0, capacity=128
    )
    assert_rows(
        packed_df.select("doc_id", "piece", "start", "length", "ids_crc32"), expected
    )

    sequences = group_by(
        collect_dicts(packed_df.orderBy("offset")), lambda row: row["sequence_id"]
    )
    assembled = dict(
        collect_rows(assemble_sequences(packed_df).select("sequence_id", "ids"))
    )
    for sequence_id, chunks in sequences.items():
        end_offsets = np.cumsum([chunk["length"] for chunk in chunks])
        assert [chunk["offset"] for chunk in chunks] == [
            0,
            *end_offsets[:-1],
        ] and end_offsets[-1] <= 128
        assert assembled[sequence_id] == b"".join(chunk["ids"] for chunk in chunks)
    assert len(sequences) <= sum(row[3] for row in expected) / 128 + 3


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(
            pack_documents(make_documents_df(spark, []), default_tokenizer(), 0)
        )
        == []
    )
