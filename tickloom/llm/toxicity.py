"""Document toxicity scoring with a convolutional classifier and per-language thresholds."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.batches import MEBIBYTE, split_batches
from tickloom.llm.documents import doc_id, text_or_empty
from tickloom.llm.sharing import broadcast_with_code
from tickloom.llm.text_cnn import CnnSettings, TextCnn
from tickloom.plans.joins import lookup_join, skew_join
from tickloom.plans.workspace import materialize

# One fold of the labelled texts is always held out, so thresholds are calibrated on unseen data.
_CALIBRATION_FOLDS = 10
_THRESHOLD_STEPS = 200


def flag_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    default_threshold: float = 0.5,
    min_examples: int = 20,
    max_examples: int = 20_000,
    max_bytes: int = 32 * MEBIBYTE,
    settings: CnnSettings = CnnSettings(),
) -> DataFrame:
    """Train a classifier on `labels` (`doc_id`, `toxic`) and score each document by text alone.

    The training sample has at most `max_examples` distinct labelled texts and `max_bytes` bytes,
    with both limits split evenly between the classes. The remaining labelled rows calibrate a
    threshold per `lang` (see `calibrate_thresholds`), falling back to `default_threshold`.

    Return `doc_id`, `lang`, `score`, `threshold` and `flagged` for each row. Null text is treated
    as empty, and a null language forms its own group. Null labels are ignored, and conflicting
    labels resolve to toxic. Rows with null ids and duplicate rows are scored normally.
    """
    doc_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy(doc_id())
    doc_labels = doc_labels.agg(F.max(F.col("toxic").cast("int") != 0).alias("toxic"))
    texts = docs.select(doc_id(), F.col("lang").cast("string"), text_or_empty())
    texts = texts.withColumn("content", F.xxhash64("text"))
    text_sizes = texts.select("doc_id", "content", F.octet_length("text").alias("size"))
    train_sample, prior_odds = _sample_training_examples(
        skew_join(text_sizes, doc_labels, ["doc_id"]), max_examples, max_bytes
    )

    examples = texts.select("content", "text").join(
        F.broadcast(train_sample), "content"
    )
    examples = examples.dropDuplicates(["content"]).toArrow().sort_by("content")
    classifier = TextCnn(settings)
    classifier.fit(
        examples["text"].combine_chunks(),
        np.asarray(examples["toxic"], int),
        prior_odds,
    )

    scores = materialize(score_texts(texts, classifier), "toxicity")
    scores = scores.withColumn("language", F.xxhash64("lang"))
    holdout_df = scores.join(F.broadcast(train_sample), "content", "left_anti")
    holdout_df = skew_join(holdout_df, doc_labels, ["doc_id"])
    thresholds = materialize(
        calibrate_thresholds(holdout_df, "language", min_examples), "thresholds"
    )
    threshold = F.coalesce("threshold", F.lit(default_threshold))
    return lookup_join(scores, thresholds, ["language"], "left").select(
        "doc_id",
        "lang",
        "score",
        threshold.alias("threshold"),
        (F.col("score") >= threshold).alias("flagged"),
    )


def score_texts(texts: DataFrame, classifier: TextCnn) -> DataFrame:
    """Replace `text` with its `score`. The broadcast model's size depends only on its settings."""
    broadcast_classifier = broadcast_with_code(texts.sparkSession, classifier)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", MEBIBYTE // 2):
            scores = pa.array(broadcast_classifier.value.score(batch["text"]))
            yield batch.drop_columns("text").append_column("score", scores)

    return texts.mapInArrow(
        score_batches, texts.drop("text").withColumn("score", F.lit(0.0)).schema
    )


def calibrate_thresholds(
    scored_df: DataFrame, group_col: str, min_examples: int = 20
) -> DataFrame:
    """Return the `threshold` on `score` that maximizes F1 against `toxic` for each group.

    The threshold is the midpoint between the scores it separates. Groups with fewer than
    `min_examples` rows of either class are omitted. Scores are binned first to keep window
    partitions small.
    """
    score_bin = F.least(
        F.floor(F.col("score") * _THRESHOLD_STEPS), F.lit(_THRESHOLD_STEPS - 1)
    )
    counts = scored_df.groupBy(group_col, score_bin.alias("step")).agg(
        F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("clean")
    )
    group_window = Window.partitionBy(group_col)
    descending_window = group_window.orderBy(F.desc("step"))

    def sum_over(col_name: str, window: Window) -> Column:
        return F.sum(col_name).over(window)

    flagged_count = sum_over("toxic", descending_window) + sum_over(
        "clean", descending_window
    )
    next_bin = F.lead("step", default=-1).over(descending_window)
    candidates = counts.select(
        group_col,
        (
            2
            * sum_over("toxic", descending_window)
            / (flagged_count + sum_over("toxic", group_window))
        ).alias("f1"),
        ((F.col("step") + next_bin + 1) / (2 * _THRESHOLD_STEPS)).alias("threshold"),
        F.least(sum_over("toxic", group_window), sum_over("clean", group_window)).alias(
            "examples"
        ),
    )
    best_threshold = F.max(F.struct("f1", "threshold"))["threshold"].alias("threshold")
    return (
        candidates.filter(F.col("examples") >= min_examples)
        .groupBy(group_col)
        .agg(best_threshold)
    )


def _sample_training_examples(
    labelled_df: DataFrame, max_examples: int, max_bytes: int
) -> tuple[DataFrame, float]:
    """Return a hash-based sample (`content`, `toxic`) and the odds of toxic before sampling."""
    distinct_texts = labelled_df.groupBy("content").agg(
        F.max("toxic").alias("toxic"), F.max("size").alias("size")
    )
    distinct_texts = materialize(distinct_texts, "labelled")
    class_counts = dict(distinct_texts.groupBy("toxic").count().collect())
    eligible_texts = distinct_texts.filter(
        F.pmod("content", F.lit(_CALIBRATION_FOLDS)) != 0
    )
    sampled_rows = []
    for is_toxic in (False, True):
        candidates = (
            eligible_texts.filter(F.col("toxic") == is_toxic)
            .orderBy("content")
            .limit(max_examples // 2)
        )
        remaining_bytes = max_bytes // 2
        for row in candidates.collect():
            if row.size <= remaining_bytes:
                sampled_rows.append({"content": row.content, "toxic": is_toxic})
                remaining_bytes -= row.size
    table = pa.Table.from_pylist(
        sampled_rows, pa.schema({"content": pa.int64(), "toxic": pa.bool_()})
    )
    prior_odds = (class_counts.get(True, 0) + 1) / (class_counts.get(False, 0) + 2)
    return labelled_df.sparkSession.createDataFrame(table), prior_odds
