"""Test quality metrics against a Python reference, and boilerplate removal on synthetic hosts."""

import random
import re
from collections import Counter

from tests.helpers import assert_rows, get_query_plan, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, random_text
from tickloom.llm.quality import (
    QUALITY_METRICS,
    QualityRules,
    evaluate_quality,
    filter_by_quality,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
FOOTER = "Copyright 2021 by the makers of this site, who keep all of their rights."


def reference_metrics(text: str | None) -> tuple:
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(5)
    }
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    num_symbols, num_chars = len(re.findall(r"[#*$%&|<>]", text or "")), sum(
        map(len, words)
    )
    return (
        len(words),
        num_chars,
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_metrics_match_python_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "b ", "a\n", "<*>\r\n", " \n"]
    rows = [(100 + n, "".join(rng.choices(fragments, k=n))) for n in range(60)]
    rows += [(200 + n, f"p q r s t {random_text(n, n)} p q r s t") for n in (39, 40)]
    rows += [*EDGE_CASE_ROWS, (300, "again " * 30_000)]
    quality_df = evaluate_quality(make_documents_df(spark, rows))
    assert not re.search("Python|Pandas|Arrow", get_query_plan(quality_df))
    expected = [(doc_id, *reference_metrics(text)) for doc_id, text in rows]
    assert_rows(quality_df.select("doc_id", *QUALITY_METRICS, "base_failed"), expected)


def test_removes_lines_only_when_frequent_within_host(spark):
    variants = [
        FOOTER,
        FOOTER.upper(),
        FOOTER.replace("2021", "1999"),
        f" {FOOTER}!\r",
        FOOTER,
    ]
    boilerplate_rows = [
        (n, f"{random_text(n, 20)}\n{line}\n---", "en", None)
        for n, line in enumerate(variants)
    ]
    low_content_rows = [(5, f"{FOOTER}\nRead more", "en", None)]
    below_threshold_rows = [
        (n, f"{random_text(n, 150)}\n{FOOTER}\n{FOOTER}", "en", "b")
        for n in range(10, 14)
    ]
    duplicate_rows = [(n, random_text(20, 30), "en", "b") for n in range(20, 60)]
    docs = make_documents_df(
        spark,
        [
            *boilerplate_rows,
            boilerplate_rows[0],
            *low_content_rows,
            *below_threshold_rows,
            *duplicate_rows,
            (99, "short"),
        ],
    )
    filtered_df = filter_by_quality(docs)
    cleaned_rows = [(n, f"{random_text(n, 20)}\n---") for n in (0, 0, 1, 2, 3, 4)]
    expected = [
        (row[0], row[1], len(row[1]))
        for row in [*cleaned_rows, *below_threshold_rows, *duplicate_rows]
    ]
    assert filtered_df.dtypes == docs.dtypes
    assert_rows(filtered_df.select("doc_id", "text", "n_chars"), expected)


def test_duplicates_across_hosts_are_cleaned_identically(spark):
    rows = [(n, f"{random_text(n, 20)}\n{FOOTER}", "en", "a") for n in range(5)]
    filtered_df = filter_by_quality(
        make_documents_df(spark, [*rows, (9, rows[0][1], "en", "mirror")])
    )
    assert (
        collect_rows(filtered_df.where("doc_id IN (0, 9)").select("text"))
        == [(random_text(0, 20),)] * 2
    )


def test_large_host_uses_absolute_document_threshold(spark):
    lines = ["Seven have this"] * 7 + ["Six have that"] * 6 + [""] * 20
    docs = make_documents_df(
        spark, [(n, f"{line}\n{random_text(n, 20)}") for n, line in enumerate(lines)]
    )
    quality_df = evaluate_quality(
        docs, rules=QualityRules(max_documents=6, max_host_share=0.5)
    )
    assert_rows(
        quality_df.where("n_removed_lines > 0").select("doc_id"),
        [(n,) for n in range(7)],
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(filter_by_quality(make_documents_df(spark, []))) == []
