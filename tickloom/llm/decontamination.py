"""Detect benchmark items in a corpus, even when their numbers, names or units were changed.

Texts are converted to templates, whose sliding windows are joined on their hash. A match counts only
if its placeholders are filled consistently: where the item repeats a value, the document must too.
Only built-in Spark functions are used.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.documents import (
    DOC_KEY,
    doc_id,
    key_columns,
    row_struct,
    text_or_empty,
)
from tickloom.llm.templates import NAME, is_placeholder, tokenize_with_template
from tickloom.plans.joins import lookup_join, skew_join
from tickloom.plans.workspace import materialize

# A window with fewer non-placeholder tokens is too generic as a template and must match verbatim.
_MIN_FIXED_TOKENS = 3


@dataclass(frozen=True)
class ContaminationRules:
    """Thresholds that determine whether a benchmark item has leaked.

    Windows have `window` tokens. Shorter items must match in full, and items under `min_tokens`
    tokens are ignored, as any prose would contain them. An item has leaked if consistent matches cover
    at least the fraction `min_share` of its tokens, or at least `enough_tokens` tokens.

    Consistency is the number of distinct values in a match's placeholders, on the side with fewer,
    divided by the number of distinct value pairs. It is 1 for a one-to-one mapping.

    `filter_words` is the size, in 64-bit words, of the Bloom filter that drops non-matching windows
    before the shuffle. It bounds the broadcast size, suits about five benchmark tokens per word and
    never changes the result.
    """

    window: int = 8
    min_tokens: int = 5
    min_share: float = 0.6
    enough_tokens: int = 13
    min_consistency: float = 0.8
    filter_words: int = 2**20


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return one row per document and `benchmark` item (`item_id`, `text`) that leaked into it.

    The columns are `DOC_KEY`, `item_id`, `coverage` (the fraction of the item's tokens matched) and
    `reparameterised` (whether any value differs). Case, whitespace and punctuation are ignored. Null
    and empty texts match nothing.

    Items that are identical, or differ only in their values, are deduplicated to the lowest id.
    This avoids a join fan-out when a benchmark is generated from a few templates.
    """
    item_windows = materialize(
        _hash_item_windows(benchmark, rules), "benchmark-windows"
    )
    widths = [
        row.width for row in item_windows.select("width").distinct().collect()
    ] or [rules.window]
    texts = docs.select(*key_columns(), text_or_empty())
    doc_windows = _explode_windows(
        _tokenize_texts(texts, DOC_KEY), F.lit(sorted(widths))
    )
    doc_windows = doc_windows.withColumn("hash", _window_hash(rules, _template_form))
    candidates = _prefilter_windows(
        doc_windows, item_windows, rules.filter_words
    ).select(*DOC_KEY, "hash", "place", _slice_window("tokens").alias("found"))
    return _verify_matches(candidates.join(item_windows, "hash"), rules)


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` and the highest-coverage leak, if any, for each row.

    Rows with null ids and duplicate rows are checked like any other. An empty benchmark flags nothing.
    """
    leaks = find_leaks(docs, benchmark, rules)
    leak = F.struct("item_id", "coverage", "reparameterised")
    summaries = leaks.groupBy(*DOC_KEY).agg(
        F.count("*").alias("n_items"),
        F.min_by(leak, F.struct(-F.col("coverage"), leak)).alias("best"),
    )
    return skew_join(
        docs.select(*key_columns(), doc_id()), summaries, DOC_KEY, "left"
    ).select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "best.*",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Drop rows that contain a leaked benchmark item and return the rest unchanged."""
    contaminated_keys = materialize(
        find_leaks(docs, benchmark, rules).select(*DOC_KEY).distinct(), "leaks"
    )
    keyed_docs = docs.select(*key_columns(), row_struct())
    return lookup_join(keyed_docs, contaminated_keys, DOC_KEY, "left_anti").select(
        "row.*"
    )


def _tokenize_texts(texts: DataFrame, passthrough_cols: list[str]) -> DataFrame:
    """Replace each text with its `tokens` and `template`."""
    return texts.select(
        *passthrough_cols,
        F.inline_outer(F.array(tokenize_with_template(F.col("text")))),
    )


def _explode_windows(tokenized: DataFrame, widths: Column) -> DataFrame:
    """Explode to one row per sliding token window, with its `width` and start position `place`."""
    with_width = tokenized.withColumn("width", F.explode(widths))
    last_start = F.size("tokens") - F.col("width")
    return with_width.withColumn(
        "place", F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start)))
    )


def _hash_item_windows(benchmark: DataFrame, rules: ContaminationRules) -> DataFrame:
    """Hash the windows of each item and its variants in every form they can take in a document.

    No names are detected in an uppercase or lowercase copy, while in title case every word is one.
    """
    texts = benchmark.groupBy(text_or_empty()).agg(F.min("item_id").alias("item_id"))
    rank = F.struct(F.isnull("item_id"), "item_id", F.xxhash64("text"))
    variants = _tokenize_texts(texts.withColumn("rank", rank), ["rank", "item_id"])
    variants = variants.filter(F.size("tokens") >= rules.min_tokens).withColumn(
        "item", _template_signature()
    )
    windows = _explode_windows(
        variants, F.array(F.least(F.size("tokens"), F.lit(rules.window)))
    )
    details = F.struct(
        "item_id",
        "width",
        F.size("tokens").alias("item_tokens"),
        _slice_window("tokens").alias("expected"),
        _slice_window("template").alias("codes"),
    )
    forms = F.array(
        *(
            _window_hash(rules, form)
            for form in (_template_form, _template_with_names_form, _verbatim_form)
        )
    )
    variant_windows = windows.select(
        "item", "place", "rank", details.alias("details"), forms.alias("forms")
    )
    variant_windows = materialize(variant_windows, "variant-windows")
    canonical_windows = variant_windows.groupBy("item", "place").agg(
        F.min_by("details", "rank").alias("first")
    )
    hashes = variant_windows.select(
        "item", "place", F.explode("forms").alias("hash")
    ).distinct()
    return skew_join(hashes, canonical_windows, ["item", "place"]).select(
        "item", "hash", F.col("place").alias("item_place"), "first.*"
    )


def _template_signature() -> Column:
    """Hash what an item's variants share: the template and which placeholders have equal values."""

    def find_first_position(code: Column, token: Column) -> Column:
        return F.when(
            is_placeholder(code), F.array_position("tokens", token)
        ).otherwise(0)

    return F.xxhash64("template", F.zip_with("template", "tokens", find_first_position))


def _template_form(code: Column, token: Column) -> Column:
    return code


def _template_with_names_form(code: Column, token: Column) -> Column:
    return F.when(code == NAME, F.xxhash64(token)).otherwise(code)


def _verbatim_form(code: Column, token: Column) -> Column:
    return F.xxhash64(token)


def _window_hash(
    rules: ContaminationRules, form: Callable[[Column, Column], Column]
) -> Column:
    def encode_window(encoder: Callable[[Column, Column], Column]) -> list[Column]:
        positions = [F.col("place") + offset for offset in range(rules.window)]
        return [
            F.when(
                F.col("width") > offset,
                encoder(F.get("template", position), F.get("tokens", position)),
            )
            for offset, position in enumerate(positions)
        ]

    num_fixed = sum(
        F.when(~is_placeholder(code), 1).otherwise(0) for code in encode_window(form)
    )
    verbatim_hash = F.xxhash64(*encode_window(_verbatim_form))
    return F.when(
        num_fixed >= _MIN_FIXED_TOKENS, F.xxhash64(*encode_window(form))
    ).otherwise(verbatim_hash)


def _slice_window(values: str) -> Column:
    return F.slice(values, F.col("place") + 1, F.col("width"))


def _prefilter_windows(
    doc_windows: DataFrame, item_windows: DataFrame, filter_words: int
) -> DataFrame:
    """Keep windows that pass a broadcast Bloom filter of item hashes (at most `filter_words` rows)."""
    word_idx = F.pmod("hash", F.lit(filter_words))
    bit_masks = [
        F.expr(f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))")
        for shift in (40, 46, 52)
    ]
    mask = reduce(Column.bitwiseOR, bit_masks)
    bloom_filter = item_windows.groupBy(word_idx.alias("word")).agg(
        F.bit_or(mask).alias("bits")
    )
    might_match = (word_idx == F.col("word")) & (F.col("bits").bitwiseAND(mask) == mask)
    return doc_windows.join(F.broadcast(bloom_filter), might_match, "left_semi")


def _verify_matches(matches: DataFrame, rules: ContaminationRules) -> DataFrame:
    """Group matching windows into alignments, check their consistency and filter by total coverage.

    Windows with the same offset between item and document form one alignment. Every set collected
    here is bounded by the length of one item.
    """
    pair_cols = [*DOC_KEY, "item", "item_id", "item_tokens"]
    aligned_tokens = matches.select(
        *pair_cols,
        (F.col("place") - F.col("item_place")).alias("shift"),
        "item_place",
        F.posexplode(F.arrays_zip("codes", "expected", "found")).alias("step", "token"),
    )
    is_slot = is_placeholder(F.col("token.codes"))
    slot_values = F.when(is_slot, F.struct("token.expected", "token.found"))
    alignments = aligned_tokens.groupBy(*pair_cols, "shift").agg(
        F.collect_set(F.col("item_place") + F.col("step")).alias("places"),
        F.collect_set(slot_values).alias("slots"),
    )
    num_distinct = F.least(
        *(F.size(F.array_distinct(f"slots.{side}")) for side in ("expected", "found"))
    )
    consistent = alignments.filter(
        num_distinct >= F.size("slots") * rules.min_consistency
    ).withColumn(
        "differs", F.exists("slots", lambda slot: slot["expected"] != slot["found"])
    )
    pair_coverage = (
        consistent.select(*pair_cols, "differs", F.explode("places").alias("place"))
        .groupBy(*pair_cols)
        .agg(
            F.size(F.collect_set("place")).alias("n"),
            F.max("differs").alias("reparameterised"),
        )
        .withColumn("coverage", F.col("n") / F.col("item_tokens"))
    )
    has_leaked = (F.col("coverage") >= rules.min_share) | (
        F.col("n") >= rules.enough_tokens
    )
    return pair_coverage.filter(has_leaked).select(
        *DOC_KEY, "item_id", "coverage", "reparameterised"
    )
