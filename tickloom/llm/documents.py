"""Shared helpers for document tables: keys, word splitting and filtering.

A document table has `doc_id` and `text`. Ids may be null or duplicated, so rows are identified by
`DOC_KEY`: `doc_rank` is the id, with nulls last, and `doc_version` is a hash of the id and text.
Rows with the same id and text are duplicates of one document.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOC_KEY = ["doc_rank", "doc_version"]

WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"

_MAX_RANK = 2**63 - 1


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def key_columns() -> list[Column]:
    """Return the column expressions for `DOC_KEY`."""
    rank = F.coalesce(doc_id(), F.lit(_MAX_RANK))
    return [
        rank.alias("doc_rank"),
        F.xxhash64(doc_id(), text_or_empty()).alias("doc_version"),
    ]


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(f"{WORD_CHAR_PATTERN}+"), 0)


def ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def row_struct() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with an operator's columns."""
    return F.struct("*").alias("row")


def unpack_rows_with_text(df: DataFrame, text_col: str) -> DataFrame:
    """Unpack the `row` struct, replacing its text with `text_col` and updating `n_chars` if present."""
    row_schema = df.schema["row"].dataType
    row = F.col("row").withField("text", F.col(text_col))
    if "n_chars" in row_schema.names:
        new_length = F.when(F.col(text_col) != F.col("row.text"), F.length(text_col))
        n_chars = new_length.otherwise(F.col("row.n_chars")).cast(
            row_schema["n_chars"].dataType
        )
        row = row.withField("n_chars", n_chars)
    return df.select(F.inline_outer(F.array(row)))
