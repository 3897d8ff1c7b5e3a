"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`. All but the last return the retained documents with the
input schema. See each operator for how it handles null, empty and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession

from tickloom.llm.credentials import redact_secrets
from tickloom.llm.decontamination import drop_contaminated
from tickloom.llm.packing import pack_documents
from tickloom.llm.quality import filter_by_quality
from tickloom.llm.queries import (
    MAX_BIT_DISTANCE,
    SEQUENCE_END_ID,
    SEQUENCE_TOKENS,
    SHINGLE_WORDS,
    default_tokenizer,
)
from tickloom.llm.simhash import drop_near_duplicates
from tickloom.plans.workspace import materialize
from tickloom.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate and drop short, repetitive or mostly boilerplate documents."""
    return filter_by_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `sf_dir`."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and related credential fields without dropping any documents."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk's token IDs and its position in a packed sequence."""
    return pack_documents(docs, default_tokenizer(), SEQUENCE_END_ID, SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("secret_scans", mask_secrets),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in `sf_dir`, materializing the output of each stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
