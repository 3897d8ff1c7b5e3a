"""Test substring deduplication against a brute-force reference implementation."""

import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.helpers import assert_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, random_text
from tickloom.llm.repeats import remove_repeated_substrings
from tickloom.llm.suffix_arrays import (
    longest_previous_factors,
    minimizer_runs,
    suffix_array,
)


def reference_remove_repeats(rows: list[tuple], size: int) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - size + 1):
            if data[start : start + size] in seen:
                duplicate_mask[start : start + size] = b"\1" * size
            seen.add(data[start : start + size])
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\1+", duplicate_mask)
        ]
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id, text] = (doc_id, len(data), spans, retained_bytes)
    return [results[row] for row in rows]


@given(st.text("ab", min_size=1, max_size=40))
def test_longest_previous_factors_match_brute_force(text):
    size = len(text)
    data = np.frombuffer(text.encode() + bytes(range(128, 128 + size)), np.uint8)
    expected = [
        max(
            n
            for n in range(size - start + 1)
            if not n or text.find(text[start : start + n]) < start
        )
        for start in range(size)
    ]
    assert (
        longest_previous_factors(*suffix_array(data, np.arange(size), size)).tolist()
        == expected
    )


@given(st.text("abc", min_size=9, max_size=80), st.integers(1, 9))
def test_equal_windows_have_equal_minimizers_in_different_runs(text, anchor_length):
    run_starts, minimizers = minimizer_runs(
        np.frombuffer(text.encode(), np.uint8), 9, anchor_length, seed=0
    )
    run_indices = np.searchsorted(run_starts, np.arange(len(text) - 8), "right") - 1
    for start in range(len(text) - 8):
        if (prev_start := text.rfind(text[start : start + 9], 0, start + 8)) >= 0:
            assert run_indices[prev_start] != run_indices[start]
            assert minimizers[run_indices[prev_start]] == minimizers[run_indices[start]]


def test_removes_duplicate_substrings_and_keeps_first_occurrence(spark):
    passage = random_text(1, 80)
    min_length_text = "".join(random.Random(2).choices("abcdefgh", k=100))
    rows = [
        *EDGE_CASE_ROWS,
        (30, f"{random_text(30, 20)} {passage}!"),
        (20, f"{passage} {random_text(20, 20)} {passage}"),
        (40, passage),
        (41, passage),
        (50, f"<{min_length_text}>"),
        (51, f"({min_length_text})[{min_length_text[:99]}]"),
        (52, min_length_text[:50]),
        (53, min_length_text[50:]),
        (60, "é" * 300_000),
        (61, "zzz"),
        (62, "z" * 101),
        (70, f"à{min_length_text[::-1]}"),
        (71, f"Ġ{min_length_text[::-1]}"),
    ]
    assert_rows(
        remove_repeated_substrings(make_documents_df(spark, rows)),
        reference_remove_repeats(rows, 100),
    )


def test_splitting_skewed_anchor_groups_preserves_result(spark):
    rng = random.Random(3)

    def make_noise() -> str:
        return "".join(rng.choices("ab\0", k=rng.randrange(12)))

    rows = [
        (doc_id, f"{make_noise()}a hot line{make_noise()}") for doc_id in range(300)
    ]
    actual_df = remove_repeated_substrings(
        make_documents_df(spark, rows), min_bytes=12, group_limit=6
    )
    assert_rows(actual_df, reference_remove_repeats(rows, 12))


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(remove_repeated_substrings(make_documents_df(spark, []))) == []
    with pytest.raises(ValueError, match="min_bytes"):
        remove_repeated_substrings(make_documents_df(spark, []), min_bytes=0)
