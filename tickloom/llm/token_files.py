"""Write and read a corpus as compressed token ids, ordered by document id.

The files are Parquet, with one row per `range_coder` block plus the ids and lengths of its
documents. Spark's built-in writer commits them, so any storage that Spark supports can be used
and an executor failure leaves no partial output.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.llm.batches import (
    MEBIBYTE,
    to_binary_array,
    split_batches,
    to_list_array,
    sizes_to_offsets,
)
from tickloom.llm.documents import DOC_KEY, doc_id, key_columns, text_or_empty
from tickloom.llm.range_coder import CorruptBlockError, decode_block, encode_block
from tickloom.llm.tokens import ID_TYPE, broadcast_encoder
from tickloom.plans.joins import lookup_join
from tickloom.plans.workspace import checkpoint

# `part` is the file's index in document id order. `offset` is a block's token offset in its file.
BLOCK_SCHEMA = """
    part int, offset long, n_tokens long, doc_ids array<long>, lengths array<long>, block binary
"""

# Blocks are already compressed and are much larger than typical Parquet rows.
_WRITER_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 16 * MEBIBYTE,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    block_bytes: int = 4 * MEBIBYTE,
) -> None:
    """Tokenize each text, append `end_id` and write to a new directory in document id order.

    Each block holds whole documents totalling about `block_bytes` of text. A null or empty text is
    encoded as just `end_id`. All rows are written, including duplicates. Null document ids sort
    last, and different texts with the same id are ordered by hash.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for chunk in split_batches(batches, "text", block_bytes):
            token_ids, lengths = encoder.value.encode(chunk["text"], end_id)
            yield pa.record_batch(
                {
                    "part": chunk["part"][:1],
                    "offset": [offset],
                    "n_tokens": [len(token_ids)],
                    "doc_ids": to_list_array(chunk["doc_id"], [len(chunk)]),
                    "lengths": to_list_array(pa.array(lengths), [len(chunk)]),
                    "block": [encode_block(token_ids)],
                }
            )
            offset += len(token_ids)

    # Salt with the source partition id to spread heavily duplicated rows across tasks.
    salt = F.spark_partition_id().alias("salt")
    texts = docs.select(*key_columns(), doc_id(), text_or_empty(), salt)
    sorted_texts = texts.repartitionByRange(*DOC_KEY, "salt").sortWithinPartitions(
        *DOC_KEY
    )
    partitioned = sorted_texts.select(
        F.spark_partition_id().alias("part"), "doc_id", "text"
    )
    partitioned.mapInArrow(compress, BLOCK_SCHEMA).write.options(
        **_WRITER_OPTIONS
    ).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `n_tokens` and binary `ids`.

    A checksum mismatch in any block fails the job.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    part_sizes = blocks.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    # An unpartitioned window is safe here because there is only one row per file.
    start_offset = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    part_offsets = checkpoint(part_sizes.select("part", start_offset.alias("origin")))
    blocks_with_offsets = lookup_join(blocks, part_offsets, ["part"])
    return blocks_with_offsets.mapInArrow(
        _decompress, "doc_id long, start long, n_tokens long, ids binary"
    )


def _decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_struct_array():
            token_ids = decode_block(row["block"].as_py())
            lengths = row["lengths"].values
            offsets = sizes_to_offsets(np.asarray(lengths))
            if offsets[-1] != len(token_ids):
                raise CorruptBlockError(
                    "The block does not hold the documents listed for it"
                )
            yield pa.record_batch(
                {
                    "doc_id": row["doc_ids"].values,
                    "start": offsets[:-1]
                    + row["origin"].as_py()
                    + row["offset"].as_py(),
                    "n_tokens": lengths,
                    "ids": to_binary_array(token_ids, offsets * ID_TYPE.itemsize),
                }
            )
