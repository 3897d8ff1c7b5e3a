"""Quality filtering based on simple text metrics and per-host boilerplate detection.

Uses only built-in Spark functions. Texts are never shuffled unless the cleaned text is selected.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import bind
from tickloom.llm.documents import (
    WORD_CHAR_PATTERN,
    doc_id,
    unpack_rows_with_text,
    row_struct,
    text_or_empty,
    split_words,
)
from tickloom.plans.joins import lookup_join, skew_join
from tickloom.plans.workspace import materialize

QUALITY_METRICS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]

_TEXT_KEY = ["content", "checksum"]
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_WINDOW_WORDS = 5


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base text checks, boilerplate detection and minimum remaining content.

    A text fails the base checks if it has fewer than `min_words` words, or if more than
    `max_repeat_percent` of its words are in repeated 5-grams.

    A line is boilerplate for a host if it appears in more than `max_documents` of the host's
    documents, or in more than `max_host_share` of them and at least `min_documents`.

    A document with lines removed is marked `depleted` if it retains fewer than `min_kept_letters`
    letters, or less than `min_kept_share` of its letters.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_documents: int = 200
    max_host_share: float = 0.01
    min_documents: int = 5
    min_kept_letters: int = 20
    min_kept_share: float = 0.2


def evaluate_quality(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute text metrics, remove per-host boilerplate lines and flag the documents to keep.

    Lines are compared on their lowercased letters only; lines without letters are never removed.
    Documents with identical text count once, and a line that is boilerplate on any of their hosts
    is removed from all of them. This stops a widely copied article from being treated as
    boilerplate, and keeps its copies identical for downstream exact deduplication.

    Return `doc_id`, the `QUALITY_METRICS`, `base_failed`, `n_removed_lines`, `depleted`, `kept`,
    `clean_text` and the input struct `row` for each row. A null text is treated as empty and fails.
    Null hosts are grouped as a single host. Null ids and duplicate rows are evaluated normally.
    """
    host = F.col(host_col).cast("string")
    metrics = docs.select(
        *_text_key(),
        doc_id(),
        row_struct(),
        F.inline_outer(F.array(compute_text_metrics(text_or_empty()))),
    )
    joined = skew_join(metrics, _find_boilerplate(docs, host, rules), _TEXT_KEY, "left")
    is_repetitive = (
        F.col("n_repeat_words") * 100 > F.col("n_words") * rules.max_repeat_percent
    )
    base_failed = (F.col("n_words") < rules.min_words) | is_repetitive
    is_depleted = F.coalesce("depleted", F.lit(False))
    return joined.select(
        "doc_id",
        *QUALITY_METRICS,
        base_failed.alias("base_failed"),
        F.coalesce(F.array_size("removed"), F.lit(0))
        .cast("long")
        .alias("n_removed_lines"),
        is_depleted.alias("depleted"),
        (~base_failed & ~is_depleted).alias("kept"),
        _remove_lines(F.col("row.text"), F.col("removed")).alias("clean_text"),
        "row",
    )


def filter_by_quality(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with boilerplate lines removed."""
    return unpack_rows_with_text(
        evaluate_quality(docs, host_col, rules).filter("kept"), "clean_text"
    )


def compute_text_metrics(text: Column) -> Column:
    """Return the `QUALITY_METRICS` of a text as a struct.

    The metrics count words, characters in words, symbols from `#*$%&|<>`, duplicates of an earlier
    line (ignoring lines without words), and words in 5-grams that occur more than once.
    """
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_CHAR_PATTERN))

    def build_metrics(words: Column) -> Column:
        values = [
            F.size(words),
            F.length(F.array_join(words, "")),
            F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            bind(lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))),
            F.when(
                F.size(words) > _WINDOW_WORDS, _count_repeated_words(words)
            ).otherwise(0),
        ]
        return F.struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(QUALITY_METRICS, values)
            )
        )

    return bind(split_words(text), build_metrics)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. A hash pre-check lets most texts skip the sort."""
    starts = F.sequence(F.lit(1), F.size(words) - _WINDOW_WORDS + 1)
    hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(words, start, _WINDOW_WORDS))
    )
    may_repeat = F.size(F.array_distinct(hashes)) < F.size(words) - _WINDOW_WORDS + 1

    def build_ngram(start: Column) -> Column:
        text = F.array_join(F.slice(words, start, _WINDOW_WORDS), " ")
        return F.struct(text.alias("text"), start.alias("start"))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_text, next_text = (
                F.get(sorted_ngrams, i + offset)["text"] for offset in (-1, 1)
            )
            return (ngram["text"] == prev_text) | (ngram["text"] == next_text)

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(sorted_starts: Column) -> Column:
        gaps = F.transform(
            sorted_starts, lambda start, i: start - F.get(sorted_starts, i - 1)
        )
        return F.aggregate(
            gaps, F.lit(0), lambda acc, gap: acc + F.least(gap, F.lit(_WINDOW_WORDS))
        )

    duplicate_starts = bind(
        F.sort_array(F.transform(starts, build_ngram)), find_duplicate_starts
    )
    return F.when(may_repeat, bind(duplicate_starts, count_covered_words)).otherwise(0)


def _find_boilerplate(docs: DataFrame, host: Column, rules: QualityRules) -> DataFrame:
    """Return the `removed` line numbers and the `depleted` flag for each text with boilerplate."""
    lines = materialize(_hash_lines(docs, host), "lines")
    host_counts = lines.groupBy("host").agg(
        F.count_distinct("content").alias("host_documents")
    )
    line_counts = lines.groupBy("host", "line").agg(
        F.count_distinct("content").alias("documents")
    )
    doc_freq = F.col("documents")
    is_common = (doc_freq >= rules.min_documents) & (
        doc_freq > F.col("host_documents") * rules.max_host_share
    )
    candidates = line_counts.filter(
        doc_freq >= min(rules.min_documents, rules.max_documents)
    )
    frequent_lines = skew_join(candidates, host_counts, ["host"])
    frequent_lines = frequent_lines.filter(is_common | (doc_freq > rules.max_documents))
    frequent_lines = materialize(
        frequent_lines.select("host", "line"), "frequent-lines"
    )

    boilerplate = lookup_join(
        lines.filter("letters > 0"), frequent_lines, ["host", "line"], "left_semi"
    )
    boilerplate_by_text = boilerplate.groupBy(*_TEXT_KEY, "all_letters").agg(
        F.collect_set(F.struct("number", "letters")).alias("lines")
    )
    remaining_letters = F.col("all_letters") - _array_sum(F.col("lines.letters"))
    relative_threshold = F.col("all_letters") * rules.min_kept_share
    is_depleted = (remaining_letters < rules.min_kept_letters) | (
        remaining_letters < relative_threshold
    )
    line_numbers = F.col("lines.number").alias("removed")
    return boilerplate_by_text.select(
        *_TEXT_KEY, line_numbers, is_depleted.alias("depleted")
    )


def _hash_lines(docs: DataFrame, host: Column) -> DataFrame:
    normalised = F.split(
        F.lower(F.regexp_replace(text_or_empty(), r"[^\p{L}\p{M}\n]+", "")), "\n"
    )
    lines = F.transform(
        normalised,
        lambda line: F.struct(
            F.xxhash64(line).alias("line"), F.length(line).alias("letters")
        ),
    )
    texts = docs.select(
        *_text_key(), F.xxhash64(host).alias("host"), lines.alias("lines")
    )
    texts = texts.withColumn("all_letters", _array_sum(F.col("lines.letters")))
    exploded = texts.select("*", F.posexplode_outer("lines").alias("number", "item"))
    return exploded.select(*_TEXT_KEY, "host", "all_letters", "number", "item.*")


def _text_key() -> list[Column]:
    """Return a join key of two text hashes, as one alone would collide across billions of texts."""
    return [
        F.xxhash64(text_or_empty()).alias("content"),
        F.hash(text_or_empty()).alias("checksum"),
    ]


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda acc, x: acc + x)


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(remaining, lambda i: F.get(lines, i)), "\n")

    return F.when(line_numbers.isNull(), text).otherwise(
        bind(F.split(text, "\n"), join_remaining_lines)
    )
