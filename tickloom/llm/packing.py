"""Pack tokenised documents into as few fixed-length training sequences as possible.

Only the histogram of piece lengths is collected to the driver. The packing plan built from it
assigns a slot to the n-th piece of each length, so pieces only need a row number within each length.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.batches import (
    MEBIBYTE,
    to_binary_array,
    split_batches,
    sizes_to_offsets,
    concat_ranges,
)
from tickloom.llm.configurations import Configuration, plan_packing
from tickloom.llm.documents import doc_id, text_or_empty
from tickloom.llm.sharing import broadcast_with_code
from tickloom.llm.tokens import ID_TYPE, broadcast_encoder
from tickloom.plans.workspace import materialize
from tickloom.session import session_settings, get_shuffle_partitions

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

# Tokenisation uses about 20x the text size in memory, so keep the Arrow batches small.
_CHUNK_BYTES = 2 * MEBIBYTE
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(_CHUNK_BYTES)}


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 2_048,
    keep_ids: bool = True,
) -> DataFrame:
    """Pack each document's token ids, followed by `end_id`, into sequences of `capacity` tokens.

    Only documents longer than `capacity` are split: the first piece holds the remainder and the rest
    are full length. Return one row per piece with `doc_id`, `piece` (zero-based), `start` (within
    the document), `length`, binary `ids` (if `keep_ids` is true), `ids_crc32`, `sequence_id` and
    `offset` (within the sequence).

    A null or empty text yields only `end_id`. Rows with null or duplicate ids are packed too.
    """
    if capacity < 1:
        raise ValueError("The capacity must be positive")
    pieces = _split_into_pieces(docs, tokenizer_file, end_id, capacity)
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids"))
    with session_settings(docs.sparkSession, _SMALL_BATCH_CONF):
        pieces = materialize(pieces if keep_ids else pieces.drop("ids"), "pieces")
    histogram = dict(sorted(pieces.groupBy("length").count().collect()))
    slots = broadcast_with_code(
        docs.sparkSession, _build_slot_table(plan_packing(histogram, capacity))
    )

    @F.arrow_udf("sequence_id long, offset long")
    def assign_slots(lengths: pa.Array, row_numbers: pa.Array) -> pa.Array:
        assignments = _look_up(slots.value, lengths.to_numpy(), row_numbers.to_numpy())
        return pa.StructArray.from_arrays(assignments, ["sequence_id", "offset"])

    packed = _number_by_length(pieces).withColumn(
        "place", assign_slots("length", "number")
    )
    return packed.select(*pieces.columns, "place.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each `sequence_id` with its binary `ids` and the `doc_ids` and `lengths` of its pieces."""
    piece = F.struct("offset", "doc_id", "length", "ids")
    sequences = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(piece)).alias("all")
    )
    return sequences.select(
        "sequence_id",
        F.aggregate("all.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("all.doc_id").alias("doc_ids"),
        F.col("all.length").alias("lengths"),
    )


def _split_into_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int
) -> DataFrame:
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "text", _CHUNK_BYTES):
            ids, doc_lengths = encoder.value.encode(chunk["text"], end_id)
            n_pieces = -(-doc_lengths // capacity)
            row_idx = np.repeat(np.arange(len(chunk)), n_pieces)
            piece_idx = concat_ranges(0 * n_pieces, n_pieces)
            end = doc_lengths[row_idx] - (n_pieces[row_idx] - 1 - piece_idx) * capacity
            length = np.minimum(end, capacity)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": end - length,
                    "length": length,
                    "ids": to_binary_array(
                        ids, sizes_to_offsets(length) * ID_TYPE.itemsize
                    ),
                }
            )

    return docs.select(doc_id(), text_or_empty()).mapInArrow(
        tokenize_and_split, _PIECES_SCHEMA
    )


def _number_by_length(pieces: DataFrame) -> DataFrame:
    """Add `number`, a zero-based row number per length. All lengths are salted, as any may be skewed."""
    key_cols = ["doc_id", "piece", "ids_crc32"]
    # Distinguish duplicate pieces by their row index in the file, which is stable across task retries.
    row_hash = F.xxhash64(*key_cols, "_metadata.row_index")
    salted = pieces.withColumn(
        "salt", F.pmod(row_hash, get_shuffle_partitions(pieces.sparkSession))
    )
    counts = salted.groupBy("length", "salt").count()
    salt_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - F.col("count")
    index_in_salt = (
        F.row_number().over(Window.partitionBy("length", "salt").orderBy(*key_cols)) - 1
    )
    with_offsets = salted.join(
        counts.withColumn("before", salt_offset), ["length", "salt"]
    )
    return with_offsets.withColumn("number", F.col("before") + index_in_salt)


def _build_slot_table(plan: Mapping[Configuration, int]) -> np.ndarray:
    """Build a lookup table of the plan's runs of equal-length pieces, sorted by length.

    Each column is one run. The rows hold its piece length, first sequence id, offset, pieces per
    sequence, and the cumulative piece count of the preceding runs.
    """
    runs, sequence_id = [], 0
    for configuration, n_sequences in plan.items():
        offset = 0
        for length, pieces_per_seq in configuration:
            runs.append(
                (
                    length,
                    sequence_id,
                    offset,
                    pieces_per_seq,
                    pieces_per_seq * n_sequences,
                )
            )
            offset += length * pieces_per_seq
        sequence_id += n_sequences
    slots = np.array(sorted(runs), np.int64).reshape(-1, 5).T.copy()
    slots[4] = sizes_to_offsets(slots[4])[:-1]
    return slots


def _look_up(
    slots: np.ndarray, lengths: np.ndarray, row_numbers: np.ndarray
) -> list[np.ndarray]:
    slot_lengths, first_seq_ids, offsets, pieces_per_seq, first_ranks = slots
    ranks = first_ranks[np.searchsorted(slot_lengths, lengths)] + row_numbers
    run = np.searchsorted(first_ranks, ranks, "right") - 1
    seq_idx, slot_idx = np.divmod(ranks - first_ranks[run], pieces_per_seq[run])
    return [first_seq_ids[run] + seq_idx, offsets[run] + slot_idx * lengths]
