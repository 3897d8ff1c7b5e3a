"""Small test corpora. All texts are synthetic."""

import random
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with columns the operators use internally.
CONFLICTING_COLUMNS = """
    row doc_rank doc_version content count score kept host line words hash fingerprint start length
    piece toxic held_out removed redacted clean_text tokens place salt a.b
""".split()

_SYLLABLES = "ba ko mi ru sel tan vo xi ñe ül".split()
WORDS = [a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in _SYLLABLES]
_CUMULATIVE_WEIGHTS = list(accumulate(1 / (rank + 20) for rank in range(len(WORDS))))


def random_text(seed: int, num_words: int) -> str:
    return " ".join(
        random.Random(seed).choices(WORDS, cum_weights=_CUMULATIVE_WEIGHTS, k=num_words)
    )


# Nulls, blank and very long texts, unusual characters, duplicate rows and duplicate IDs.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "One"),
    (5, "ÉCOLE İß\u00a0x\u2028y 😀\x00 <|endoftext|>  it's\n\n 12,5.\u3000 ×."),
    (6, random_text(6, 60)),
    (6, random_text(6, 60)),
    (7, random_text(7, 50)),
    (7, random_text(70, 50)),
    (None, random_text(8, 40)),
    (None, None),
    (-(2**63), random_text(9, 30)),
    (10, random_text(10, 60_000)),
]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from `(doc_id, text[, lang[, source]])`, adding `CONFLICTING_COLUMNS`."""
    padded_rows = [
        (*(*row, None, None)[:4], row[1] and len(row[1]) or None) for row in rows
    ]
    extra_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    return (
        make_df(spark, padded_rows, DOCUMENTS_SCHEMA)
        .withColumns(extra_columns)
        .coalesce(num_partitions)
    )
