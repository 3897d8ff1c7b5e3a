"""Detect and redact secrets, including credential parts that are only sensitive in combination.

Strong findings are always reported. A username, host or random-looking string is harmless on its
own, so these weak candidates are reported only when a complementary finding is nearby in the
same scope. Scopes never span documents, so no shuffle is required.
"""

import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.documents import (
    doc_id,
    unpack_rows_with_text,
    row_struct,
    text_or_empty,
)

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"

_COMPLEMENTARY_ROLES = {
    IDENTIFIER: [SECRET],
    ENDPOINT: [SECRET],
    SECRET: [IDENTIFIER, ENDPOINT],
}


class Detector(NamedTuple):
    """A regex whose last group captures a value, which needs at least `min_length` characters."""

    kind: str
    role: str
    pattern: str
    min_length: int = 1


class Finding(NamedTuple):
    """A match with code point offsets, `end` exclusive. Its value begins at `value_start`."""

    kind: str
    role: str
    start: int
    value_start: int
    end: int
    is_linked: bool = False


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_PATTERN = r"([A-Za-z0-9+/_.=-]+)"
_HOST_PATTERN = r"[A-Za-z0-9][A-Za-z0-9.-]*(?::[0-9]+)?"

STRONG_DETECTORS = (
    Detector(
        "assign",
        SECRET,
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
        6,
    ),
    Detector("access", IDENTIFIER, r"(AKIA[A-Z0-9]+)", 20),
    Detector("hex", SECRET, r"([0-9a-f]{24,})"),
)

WEAK_DETECTORS = (
    Detector(
        "account",
        IDENTIFIER,
        rf"(?i:user|user_?name|login|uid|sid|(?:account|client|app|key)_?id){_ASSIGNMENT_PATTERN}([\w.@-]+)",
        3,
    ),
    Detector("url_account", IDENTIFIER, r"://([\w.%-]+)(?=:[^\s/@]+@)"),
    Detector(
        "key",
        SECRET,
        rf"(?i:pwd|pass|passphrase|auth|key){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
        6,
    ),
    Detector("url_password", SECRET, r"://[\w.%-]+:([^\s/@]+)(?=@)"),
    Detector("opaque", SECRET, r"([A-Za-z0-9+/_-]{24,}={0,2})"),
    Detector("url", ENDPOINT, rf"://(?:[^\s/@]+@)?({_HOST_PATTERN})"),
    Detector(
        "host",
        ENDPOINT,
        rf"(?i:host|hostname|server|endpoint){_ASSIGNMENT_PATTERN}((?>{_HOST_PATTERN}))(?!:/)",
    ),
    Detector("address", ENDPOINT, r"\b((?:[0-9]{1,3}\.){3}[0-9]{1,3}(?::[0-9]+)?)\b"),
)

# A blank line or a config section header starts a new scope.
_SCOPE_BOUNDARY_PATTERN = r"\n[ \t\r]*(?=\n|\[[\w .-]+\][ \t\r]*\n)"

_FINDINGS_SCHEMA = """
    array<struct<
        kind: string, role: string, start: long, value_start: long, end: long, is_linked: boolean
    >>
"""
_FINDING_TYPES = [
    pa.string(),
    pa.string(),
    pa.int64(),
    pa.int64(),
    pa.int64(),
    pa.bool_(),
]


def scan_secrets(docs: DataFrame, max_distance: int = 200) -> DataFrame:
    """Return `doc_id` and `findings` for each row, with findings sorted by start, then detector order.

    Findings are linked if they are at most `max_distance` characters apart. Null or empty text has no
    findings. Rows with null ids and duplicate rows are scanned like any other.
    """

    @F.arrow_udf(_FINDINGS_SCHEMA)
    def scan(texts: pa.Array) -> pa.Array:
        findings = [[] for _ in range(len(texts))]
        for row_idx in _find_candidate_rows(texts):
            findings[row_idx] = find_secrets(texts[row_idx].as_py(), max_distance)
        return pa.array(
            findings, pa.list_(pa.struct(zip(Finding._fields, _FINDING_TYPES)))
        )

    return docs.select(doc_id(), scan(text_or_empty()).alias("findings"))


def redact_secrets(
    docs: DataFrame, max_distance: int = 200, mask: str = "[REDACTED]"
) -> DataFrame:
    """Return every row, with the value of each finding in its text replaced by `mask`."""

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        redacted_texts = [None] * len(texts)
        for row_idx in _find_candidate_rows(texts):
            text = texts[row_idx].as_py()
            redacted_texts[row_idx] = _mask_findings(
                text, find_secrets(text, max_distance), mask
            )
        return pa.array(redacted_texts, pa.string())

    redacted = F.coalesce(redact(text_or_empty()), "text").alias("redacted")
    return unpack_rows_with_text(docs.select(row_struct(), redacted), "redacted")


def is_strong(finding: Column) -> Column:
    return finding["kind"].isin([detector.kind for detector in STRONG_DETECTORS])


def find_secrets(text: str, max_distance: int = 200) -> list[Finding]:
    """Return the strong findings in `text`, plus weak ones linked to a complementary finding."""
    findings = [
        finding
        for detector in STRONG_DETECTORS + WEAK_DETECTORS
        for finding in _run_detector(detector, text)
    ]
    findings.sort(key=lambda finding: finding.start)
    get_scope = partial(
        bisect_right,
        [match.end() for match in re.finditer(_SCOPE_BOUNDARY_PATTERN, text)],
    )
    strong_kinds = {detector.kind for detector in STRONG_DETECTORS}
    return [
        finding
        for _, scope_findings in groupby(
            findings, lambda finding: get_scope(finding.start)
        )
        for finding in _link_findings(list(scope_findings), max_distance)
        if finding.is_linked or finding.kind in strong_kinds
    ]


def _find_candidate_rows(texts: pa.Array) -> np.ndarray:
    """Return the indices of rows that may have a finding. This fast prefilter rules out most rows.

    Every finding requires a strong match or a secret. Arrow regexes do not support lookahead.
    """
    detectors = [
        *STRONG_DETECTORS,
        *(detector for detector in WEAK_DETECTORS if detector.role == SECRET),
    ]
    pattern = "|".join(detector.pattern.replace("(?=", "(?:") for detector in detectors)
    return np.flatnonzero(pc.match_substring_regex(texts, pattern))


def _run_detector(detector: Detector, text: str) -> Iterator[Finding]:
    for match in re.finditer(detector.pattern, text, re.ASCII):
        value = match[match.lastindex]
        if len(value) >= detector.min_length and (
            detector.kind != "opaque" or _has_mixed_case_and_digits(value)
        ):
            yield Finding(
                detector.kind,
                detector.role,
                match.start(),
                *match.span(match.lastindex),
            )


def _has_mixed_case_and_digits(value: str) -> bool:
    return all(
        any(map(predicate, value))
        for predicate in (str.isdigit, str.isupper, str.islower)
    )


def _link_findings(findings: list[Finding], max_distance: int) -> list[Finding]:
    """Set `is_linked` on one scope's findings using a range semi-join against complementary roles.

    A complementary finding must end before the value or start after it, within `max_distance`, so
    that overlapping matches of the same characters cannot confirm each other.
    """
    roles = np.array([finding.role for finding in findings])
    starts, ends = np.array(
        [(finding.value_start, finding.end) for finding in findings]
    ).T
    is_linked = np.zeros(len(findings), bool)
    for role, complements in _COMPLEMENTARY_ROLES.items():
        has_role = roles == role
        is_complement = np.isin(roles, complements)
        linked_before = _any_between(
            ends[is_complement], starts[has_role] - max_distance, starts[has_role]
        )
        linked_after = _any_between(
            starts[is_complement], ends[has_role], ends[has_role] + max_distance
        )
        is_linked[has_role] = linked_before | linked_after
    return [
        finding._replace(is_linked=linked)
        for finding, linked in zip(findings, is_linked.tolist())
    ]


def _any_between(
    points: np.ndarray, lower_bounds: np.ndarray, upper_bounds: np.ndarray
) -> np.ndarray:
    points = np.sort(points)
    return np.searchsorted(points, upper_bounds, "right") > np.searchsorted(
        points, lower_bounds
    )


def _mask_findings(text: str, findings: list[Finding], mask: str) -> str:
    segments, cursor = [], 0
    for start, end in sorted(
        (finding.value_start, finding.end) for finding in findings
    ):
        if start >= cursor:
            segments += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*segments, text[cursor:]])
