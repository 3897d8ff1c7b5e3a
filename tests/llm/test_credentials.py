"""Tests for secret and credential detection. All keys, passwords and hosts here are fake."""

import random
import re

import pytest

from tests.helpers import assert_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df
from tickloom.llm.credentials import find_secrets, redact_secrets, scan_secrets

FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
FAKE_OPAQUE_SECRET = "Made0Up/For+The1Test" * 2
FAKE_HEX_TOKEN = "0123456789abcdef" * 2
STRONG_PATTERNS = {
    "assign": (
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]+)", 24),
}


def find_strong_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, min_length) in STRONG_PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_scan_matches_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        "Token",
        "toKen",
        "api_key",
        "pwd",
        "user",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "\n",
        "abc12",
    ]
    fragments += [
        FAKE_ACCESS_KEY,
        FAKE_ACCESS_KEY[:19],
        FAKE_HEX_TOKEN[:23],
        "f",
        FAKE_OPAQUE_SECRET,
        "db://",
        "me:pw@",
        "10.0.0.1",
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + n, "".join(rng.choices(fragments, k=7))) for n in range(3_000)),
    ]
    actual = collect_rows(scan_secrets(make_documents_df(spark, rows)))
    assert [doc_id for doc_id, _ in actual] == [doc_id for doc_id, _ in rows]
    for (_, text), (_, findings) in zip(rows, actual):
        assert findings == [finding._asdict() for finding in find_secrets(text or "")]
        strong_spans = [
            (f["kind"], f["start"], f["end"])
            for f in findings
            if f["kind"] in STRONG_PATTERNS
        ]
        assert strong_spans == find_strong_spans(text or "")


@pytest.mark.parametrize(
    "text, kinds",
    [
        (f"{FAKE_ACCESS_KEY} {FAKE_OPAQUE_SECRET}", ["access", "opaque"]),
        (FAKE_OPAQUE_SECRET, []),
        ("user = carol\nhost = db.example.org", []),
        (
            "user = carol\npwd = hunter22\nhost = db.example.org:5432",
            ["account", "key", "host"],
        ),
        ("endpoint: https://api.example.org token: abcdef1", ["url", "assign"]),
        (
            "sql://carol:hunter22@db.example.org/shop",
            ["url_account", "url_password", "url"],
        ),
        ("user = carol\n\npwd = hunter22", []),
        ("[one]\nuser = carol\n[two]\npwd = hunter22", []),
        (f"10.1.2.3{' ' * 200}{FAKE_HEX_TOKEN}", ["address", "hex"]),
        (f"10.1.2.3{' ' * 201}{FAKE_HEX_TOKEN}", ["hex"]),
        (f"user={FAKE_HEX_TOKEN}", ["hex"]),
    ],
)
def test_weak_matches_require_nearby_related_match_in_same_scope(text, kinds):
    assert [finding.kind for finding in find_secrets(text)] == kinds


def test_redacts_values_and_leaves_other_rows_unchanged(spark):
    text = f'é token = "{FAKE_HEX_TOKEN}", login: carol.'
    expected_text = 'é token = "[REDACTED]", login: [REDACTED]'
    redacted_df = redact_secrets(
        make_documents_df(spark, [*EDGE_CASE_ROWS, (20, text)])
    )
    assert_rows(
        redacted_df, make_documents_df(spark, [*EDGE_CASE_ROWS, (20, expected_text)])
    )
    assert find_secrets(expected_text) == []


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(scan_secrets(make_documents_df(spark, []))) == []
