"""Rule-based URL filtering, with character n-gram language models as a fallback.

One Markov model is trained on allowed URLs and one on blocked URLs. Each predicts a character from
the longest sufficiently frequent context, interpolated with shorter ones (Witten-Bell smoothing).
A URL's score is its log-likelihood ratio per character. Only built-in Spark functions are used,
and the models are tables that are never collected to the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from math import inf

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.columns import bind
from tickloom.llm.documents import ascii_lower
from tickloom.plans.joins import lookup_join
from tickloom.plans.workspace import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_START, _END = "\x02", "\x03"
_UNSEEN_CHAR_PROBABILITY = 1 / 256

# Candidate thresholds are multiples of the bin width, within this many bins of zero.
_SCORE_BIN_WIDTH = 0.001
_SCORE_BINS = 20_000


@dataclass(frozen=True)
class UrlModel:
    """Hyperparameters for the URL language models.

    Contexts have up to `max_order` characters and must occur at least `min_count` times to be used.
    One in `calibration_folds` labelled URLs is held out to calibrate the threshold.
    """

    max_order: int = 4
    min_count: int = 3
    calibration_folds: int = 5


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from a small list of `(host, path, verdict)` tuples."""
    columns = [pa.array([rule[i] for rule in rules], pa.string()) for i in range(3)]
    return spark.createDataFrame(pa.table(columns, ["host", "path", "verdict"]))


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    examples: DataFrame | None = None,
    model: UrlModel = UrlModel(),
) -> DataFrame:
    """Classify each page's `url`; return `page_id`, `host`, `path`, `rule`, `verdict`, `score`.

    A rule (see `create_rule_table`) matches by path prefix on its host and all subdomains. The
    longest match takes precedence, and ties resolve to block. Unmatched URLs are blocked if their
    score reaches the threshold that best separates held-out labelled URLs. The labelled set
    consists of the distinct URLs matched by a rule and any `examples` (`url`, `verdict`).
    Unmatched URLs are only blocked if the training data contains both verdicts.

    A null URL is treated as empty. Without `://`, host and path are empty and no rule matches.
    Rules with a null host or verdict are ignored, and a null path is treated as empty. Every input
    row gets a result.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    page_urls = pages.select("page_id", url.alias("url"), F.md5(url).alias("address"))
    distinct_urls = page_urls.select("address", "url").distinct()
    rule_results = materialize(_apply_rules(distinct_urls, rules), "urls")
    all_urls = rule_results.select("address", "url", "verdict")
    if examples is not None:
        all_urls = all_urls.union(examples.select(F.md5(url), url, "verdict"))
        all_urls = all_urls.groupBy("address", "url").agg(
            F.max("verdict").alias("verdict")
        )
    is_holdout = F.pmod(F.xxhash64("url"), F.lit(model.calibration_folds)) == 0
    scores = materialize(
        _score_urls(all_urls.withColumn("held_out", is_holdout), model), "url-scores"
    )
    model_verdict = F.when(
        F.col("score") >= _calibrate_threshold(scores), BLOCK
    ).otherwise(ALLOW)
    classified_urls = rule_results.join(
        scores.select("address", "score"), "address"
    ).select(
        "address",
        "host",
        "path",
        "rule",
        F.coalesce("verdict", model_verdict).alias("verdict"),
        "score",
    )
    verdicts = materialize(classified_urls, "url-verdicts")
    return lookup_join(page_urls.drop("url"), verdicts, ["address"]).drop("address")


def _apply_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add `host`, `path`, `rule` and `verdict`, matching on the host and its parent domains."""
    prefix = F.coalesce("path", F.lit(""))
    rules = rules.dropna(subset=["host", "verdict"]).select(
        ascii_lower(F.col("host")).alias("domain"), prefix.alias("prefix"), "verdict"
    )
    max_domain_depth = (
        rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    )
    urls = urls.withColumns(
        {
            "host": ascii_lower(F.regexp_extract("url", _HOST_PATH_PATTERN, 1)),
            "path": F.regexp_extract("url", _HOST_PATH_PATTERN, 2),
        }
    )
    host_suffixes = [
        F.substring_index("host", ".", -depth)
        for depth in range(1, max_domain_depth + 1)
    ]
    domains = urls.withColumn(
        "domain", F.explode(F.array_distinct(F.array(*host_suffixes)))
    )
    rule = F.concat("domain", "prefix")
    ranked_rule = F.struct(F.length(rule), "verdict", rule.alias("rule"))
    best_match = F.max(F.when(F.col("path").startswith(F.col("prefix")), ranked_rule))
    return (
        lookup_join(domains, rules, ["domain"], "left")
        .groupBy(*urls.columns)
        .agg(best_match.alias("best"))
        .select(*urls.columns, "best.rule", "best.verdict")
    )


def _score_urls(urls: DataFrame, model: UrlModel) -> DataFrame:
    """Return each URL's mean log-likelihood ratio (blocked over allowed) per character."""
    group_cols = ["address", "verdict", "held_out"]
    ngrams = urls.select(
        *group_cols,
        F.explode(_char_ngrams(F.col("url"), model.max_order)).alias("gram"),
    )
    ngram_counts = ngrams.groupBy("gram").agg(
        *(
            F.count_if((F.col("verdict") == verdict) & ~F.col("held_out")).alias(
                verdict
            )
            for verdict in (ALLOW, BLOCK)
        )
    )
    log_ratios = materialize(
        _compute_log_likelihood_ratios(materialize(ngram_counts, "url-grams"), model),
        "url-ratios",
    )
    scored_ngrams = lookup_join(ngrams, log_ratios, ["gram"])
    # Decimal sums are order-independent, which keeps verdicts deterministic across runs.
    total = F.sum(F.col("log_ratio").cast("decimal(18, 12)")).cast("double")
    return scored_ngrams.groupBy(*group_cols).agg((total / F.count("*")).alias("score"))


def _char_ngrams(url: Column, order: int) -> Column:
    """Return the n-grams of `order + 1` characters in a URL padded with start and end markers."""
    characters = F.split(F.concat(F.lit(_START * order), F.lower(url), F.lit(_END)), "")
    return bind(
        characters,
        lambda chars: F.transform(
            F.sequence(F.lit(1), F.size(chars) - order),
            lambda start: F.array_join(F.slice(chars, start, order + 1), ""),
        ),
    )


def _compute_log_likelihood_ratios(
    ngram_counts: DataFrame, model: UrlModel
) -> DataFrame:
    """Compute the log-likelihood ratio of the two models once per distinct n-gram."""
    orders = ngram_counts.withColumn(
        "order", F.explode(F.sequence(F.lit(0), F.lit(model.max_order)))
    )
    suffixes = orders.withColumn("ending", F.right(F.col("gram"), F.col("order") + 1))
    suffix_counts = suffixes.groupBy("ending").agg(
        *(F.sum(verdict).alias(verdict) for verdict in (ALLOW, BLOCK))
    )
    # A context has one row per next character, so the alphabet size bounds each window partition.
    context_window = Window.partitionBy(F.left(F.col("ending"), F.length("ending") - 1))
    stats_cols = [
        F.struct(
            F.col(verdict).alias("count"),
            F.sum(verdict).over(context_window).alias("total"),
            F.count_if(F.col(verdict) > 0).over(context_window).alias("followers"),
        ).alias(verdict)
        for verdict in (ALLOW, BLOCK)
    ]
    suffix_stats = materialize(
        suffix_counts.select("ending", *stats_cols), "url-contexts"
    )
    stats_by_order = lookup_join(
        suffixes.select("gram", "order", "ending"), suffix_stats, ["ending"]
    )
    backoff_chains = stats_by_order.groupBy("gram").agg(
        F.sort_array(F.collect_list(F.struct("order", ALLOW, BLOCK))).alias("chain")
    )

    def interpolate(lower_order_prob: Column, stats: Column) -> Column:
        smoothed_prob = (stats["count"] + stats["followers"] * lower_order_prob) / (
            stats["total"] + stats["followers"]
        )
        return F.when(
            stats["total"] >= max(model.min_count, 1), smoothed_prob
        ).otherwise(lower_order_prob)

    allow_prob, block_prob = (
        F.aggregate(f"chain.{verdict}", F.lit(_UNSEEN_CHAR_PROBABILITY), interpolate)
        for verdict in (ALLOW, BLOCK)
    )
    return backoff_chains.select(
        "gram", F.log(block_prob / allow_prob).alias("log_ratio")
    )


def _calibrate_threshold(scores: DataFrame) -> float:
    """Return the median of the thresholds that maximize balanced accuracy on held-out URLs.

    Return infinity if the training set lacks either verdict, or zero if only the holdout set does.
    """
    score_bin = F.floor(F.col("score") / _SCORE_BIN_WIDTH)
    score_bin = F.greatest(F.lit(-_SCORE_BINS), F.least(score_bin, F.lit(_SCORE_BINS)))
    labelled_df = scores.filter(F.col("verdict").isin(ALLOW, BLOCK))
    histogram = (
        labelled_df.groupBy("verdict", F.when(F.col("held_out"), score_bin))
        .count()
        .collect()
    )
    counts = {(verdict, bin_index): n for verdict, bin_index, n in histogram}
    if not all([counts.pop((verdict, None), 0) for verdict in (ALLOW, BLOCK)]):
        return inf
    allowed_counts, blocked_counts = (
        [
            counts.get((verdict, bin_index), 0)
            for bin_index in range(-_SCORE_BINS, _SCORE_BINS + 1)
        ]
        for verdict in (ALLOW, BLOCK)
    )
    num_allowed = sum(allowed_counts)
    num_blocked = sum(blocked_counts)
    if not (num_allowed and num_blocked):
        return 0.0
    gains = list(
        accumulate(
            a * num_blocked - b * num_allowed
            for a, b in zip(allowed_counts, blocked_counts)
        )
    )
    max_gain = max(gains)
    best_bins = [
        bin_index
        for bin_index, gain in enumerate(gains, 1 - _SCORE_BINS)
        if gain == max_gain
    ]
    return best_bins[len(best_bins) // 2] * _SCORE_BIN_WIDTH
