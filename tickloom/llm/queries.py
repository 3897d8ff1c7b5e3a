"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

The tables are `documents` (doc_id, text, lang, source, n_chars), `benchmark` (item_id, text),
`labels` (doc_id, toxic) and `pages` (page_id, url). Where an operator returns texts or token ids,
its query returns their digests instead.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.credentials import STRONG_DETECTORS, is_strong, scan_secrets
from tickloom.llm.decontamination import flag_contamination
from tickloom.llm.language_model import score_documents, train_language_model
from tickloom.llm.packing import pack_documents
from tickloom.llm.quality import QUALITY_METRICS, evaluate_quality
from tickloom.llm.repeats import remove_repeated_substrings
from tickloom.llm.simhash import group_near_duplicates
from tickloom.llm.token_files import read_token_files, write_token_files
from tickloom.llm.toxicity import flag_toxicity
from tickloom.llm.urls import ALLOW, BLOCK, filter_urls, create_rule_table
from tickloom.plans.workspace import new_work_folder
from tickloom.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
TOXIC_SCORE = 0.7
SEQUENCE_TOKENS = 2_048
SEQUENCE_END_ID = 0

URL_RULES = [
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
]


def default_tokenizer() -> str:
    """Return the path of the byte-level BPE tokenizer in `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise each document after removing 100-byte substrings that occurred earlier."""
    return remove_repeated_substrings(
        read_table(spark, sf_dir, "documents"), min_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with substituted values."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return flag_contamination(read_table(spark, sf_dir, "documents"), benchmark)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels of two thirds of the ids."""
    held_out = _in_fold(1, of=3)
    labels = read_table(spark, sf_dir, "labels").filter(~held_out)
    return flag_toxicity(
        read_table(spark, sf_dir, "documents"), labels, TOXIC_SCORE
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
        F.col("threshold").alias("language_threshold"),
        "flagged",
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    docs = read_table(spark, sf_dir, "documents")
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    groups = group_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.select("doc_id", fingerprint_hex, "component_id")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes after per-source boilerplate removal."""
    results = evaluate_quality(read_table(spark, sf_dir, "documents"))
    return results.select(
        "doc_id", *QUALITY_METRICS, "base_failed", "kept", "n_removed_lines", "depleted"
    )


def token_file_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and read back compressed token files, returning each document's offset and checksum."""
    output_dir = new_work_folder(spark, "token-files")
    write_token_files(
        read_table(spark, sf_dir, "documents"),
        output_dir,
        default_tokenizer(),
        end_id=2,
    )
    documents = read_token_files(spark, output_dir)
    return documents.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secrets and linked credential parts as `kind:start:end` spans."""

    def count_findings(kind: str) -> Column:
        return F.size(
            F.filter("findings", lambda finding: finding["kind"] == kind)
        ).cast("long")

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    return scan_secrets(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            count_findings(detector.kind).alias(f"n_{detector.kind}")
            for detector in STRONG_DETECTORS
        ),
        F.sha2(format_spans(F.filter("findings", is_strong)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on six sevenths of the ids."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(2, of=7)
    model = train_language_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page by `URL_RULES`, falling back to similarity with URLs that match a rule."""
    return filter_urls(
        read_table(spark, sf_dir, "pages"), create_rule_table(spark, URL_RULES)
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's sequence id and offset."""
    docs = read_table(spark, sf_dir, "documents")
    tokenizer_file = default_tokenizer()
    return pack_documents(
        docs, tokenizer_file, SEQUENCE_END_ID, SEQUENCE_TOKENS, keep_ids=False
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of the id string modulo `of` equals `fold`. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
