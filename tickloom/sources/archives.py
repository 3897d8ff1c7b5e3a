"""Decompress files on the executors.

Spark's text source infers the codec from the file name alone, and on a corrupt archive can only
fail or keep the lines read so far. Here it supplies the raw bytes instead, so the caller can
specify the codec, and corruption is flagged by a final line with null text.
"""

import bz2
import codecs
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CODEC_BY_EXTENSION = {"gz": "gzip", "bz2": "bzip2", "deflate": "deflate"}

_DECOMPRESSORS = {
    "gzip": partial(zlib.decompressobj, zlib.MAX_WBITS + 16),
    "bzip2": bz2.BZ2Decompressor,
    "deflate": zlib.decompressobj,
}
_BLOCK_BYTES = 1024 * 1024
_BLOCK_SCHEMA = pa.schema(
    {"file_name": pa.string(), "block": pa.int64(), "text": pa.string()}
)


class _CorruptFileError(Exception):
    """Raised when the bytes are not UTF-8 text compressed with the expected codec."""


def decompress_lines(records: DataFrame) -> DataFrame:
    """Decompress archives into rows of `file_name`, `block`, `line_id` and `line_text`.

    `records` has `file_name`, `codec`, `size` and `record` (LF-delimited bytes). Each file's
    records must be in order and in one partition. Archives are streamed, never fully buffered.
    A single task decompresses each, so line blocks are repartitioned for the far costlier parsing.
    """
    blocks = records.mapInArrow(
        _decompress, "file_name string, block bigint, text string"
    )
    lines = F.posexplode_outer(F.split("text", "\n")).alias("line_id", "line_text")
    exploded = blocks.repartition("file_name", "block").select(
        "file_name", "block", lines
    )
    return exploded.withColumn(
        "line_id", F.coalesce("line_id", F.lit(0)).cast("long") + 1
    )


def _decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffer_size = [], 0
    for (file_name, codec, size), parts in groupby(
        _reassemble_records(batches), itemgetter(0)
    ):
        compressed = _restore_original_bytes(map(itemgetter(1), parts), size)
        for block, text in enumerate(
            _iter_line_blocks(_decompress_streams(compressed, codec))
        ):
            buffer.append({"file_name": file_name, "block": block, "text": text})
            buffer_size += len(text or file_name)
            if buffer_size >= _BLOCK_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, _BLOCK_SCHEMA)
                buffer, buffer_size = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _BLOCK_SCHEMA)


def _reassemble_records(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, bytes]]:
    """Concatenate consecutive records from the same file, terminating each with LF."""
    for batch in batches:
        run_ends = pc.run_end_encode(batch["file_name"]).run_ends.to_pylist()
        for start, end in pairwise([0, *run_ends]):
            file_key = tuple(
                batch[name][start].as_py() for name in ("file_name", "codec", "size")
            )
            yield file_key, b"\n".join(
                [*batch["record"][start:end].to_numpy(False), b""]
            )


def _restore_original_bytes(parts: Iterable[bytes], size: int) -> Iterator[bytes]:
    """Drop the trailing LF if the file did not have one, and validate the total byte count."""
    for part in parts:
        yield part[:size]
        size -= len(part)
    if size not in (0, -1):
        raise _CorruptFileError


def _decompress_streams(compressed: Iterable[bytes], codec: str) -> Iterator[bytes]:
    """Decompress concatenated streams, rejecting trailing data other than gzip's zero padding."""
    decompressor, padding = None, b""
    for data in compressed:
        while decompressor or (data := data.lstrip(padding)):
            decompressor = decompressor or _DECOMPRESSORS[codec]()
            try:
                chunk = decompressor.decompress(data, _BLOCK_BYTES)
            except (OSError, zlib.error) as error:
                raise _CorruptFileError from error
            yield chunk
            if decompressor.eof:
                data = decompressor.unused_data
                decompressor = None
                padding = b"\0" * (codec == "gzip")
            elif not ((data := getattr(decompressor, "unconsumed_tail", b"")) or chunk):
                break
    if decompressor:
        raise _CorruptFileError


def _iter_line_blocks(chunks: Iterable[bytes]) -> Iterator[str | None]:
    """Yield blocks of complete lines joined by LF, followed by None if the file is corrupt."""
    decode = codecs.getincrementaldecoder("utf-8-sig")().decode
    remainder = b""
    try:
        for chunk in chunks:
            complete_lines, separator, remainder = (remainder + chunk).rpartition(b"\n")
            if separator:
                yield decode(complete_lines + b"\n").replace("\r\n", "\n")[:-1]
        if (last_line := decode(remainder + b"\n")) != "\n":
            yield last_line.replace("\r\n", "\n")[:-1]
    except (_CorruptFileError, UnicodeDecodeError):
        yield None
