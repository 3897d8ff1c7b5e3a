"""Exact substring deduplication using longest previous factor (LPF) arrays.

A corpus-wide suffix array would be many times larger than the corpus, so suffixes are partitioned
by the minimizer of their prefix, called the "anchor". Matching suffixes share an anchor. Adjacent
suffixes usually do too, so they are shuffled together as a short text segment. Anchors that occur
only once are skipped. Tasks build suffix arrays for the remaining anchors in parallel.

Skewed anchors are salted across several groups. Suffixes with no earlier match in their salted
group are regrouped in another pass, using longer anchors to distinguish their contexts.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import (
    MEBIBYTE,
    to_binary_array,
    split_batches,
    to_bytes_and_offsets,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
)
from tickloom.llm.documents import DOC_KEY, doc_id, key_columns, text_or_empty
from tickloom.llm.suffix_arrays import (
    longest_previous_factors,
    minimizer_runs,
    suffix_array,
)
from tickloom.plans.joins import skew_join
from tickloom.plans.workspace import materialize

type Batches = Iterator[pa.RecordBatch]

_PIECE_KEY = ["doc_rank", "piece"]
_ANCHORS_SCHEMA = (
    "doc_rank long, piece long, anchor long, offset long, size long, occurrences long"
)
_RUNS_SCHEMA = "doc_rank long, doc_version long, start long, end long, content binary"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"

_SEGMENTS_PER_ARRAY = 256


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 100, group_limit: int = 1_024
) -> DataFrame:
    """Remove every byte covered by a `min_bytes`-byte substring that has an earlier occurrence.

    An occurrence is earlier if it has a smaller document id, or a smaller offset in the same
    document. Substrings may overlap, never span documents and are matched against the original
    input. The result is exact: hashes only determine which suffixes are sorted together, in groups
    of up to roughly `group_limit` segments.

    For each row, return `doc_id`, `n_bytes`, `removed` (maximal UTF-8 byte ranges, end exclusive)
    and `kept` (the remaining bytes). A range can split a character, so `kept` is binary.

    Null texts are treated as empty and null ids sort last. Different texts with the same id are
    ordered by hash. Duplicate rows count as one document: each gets the same result, and none is
    treated as a repeat of another.
    """
    if min_bytes < 1 or group_limit < 2:
        raise ValueError("min_bytes must be at least 1 and group_limit at least 2")
    texts = docs.select(
        *key_columns(), doc_id(), text_or_empty().cast("binary").alias("content")
    )
    matches = _find_duplicate_spans(texts, min_bytes, group_limit)
    spans = matches.groupBy(*DOC_KEY).agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    return (
        skew_join(texts, spans, DOC_KEY, "left")
        .drop(*DOC_KEY)
        .mapInArrow(_remove_spans, _RESULT_SCHEMA)
    )


def _find_duplicate_spans(
    texts: DataFrame, min_bytes: int, group_limit: int
) -> DataFrame:
    """Return possibly overlapping spans that cover exactly the bytes to remove."""
    pieces = texts.select(*DOC_KEY, F.lit(0).cast("long").alias("start"), "content")
    anchor_sizes = chain(
        [min_bytes // 3 or 1, min_bytes * 4 // 5 or 1], repeat(min_bytes)
    )
    matches = []
    for seed, anchor_size in enumerate(anchor_sizes):
        find_anchors = partial(
            _find_anchors, window=min_bytes, size=anchor_size, seed=seed
        )
        pieces = pieces.withColumn("piece", F.xxhash64("doc_version", "start"))
        anchors = pieces.select(*_PIECE_KEY, "content").mapInArrow(
            find_anchors, _ANCHORS_SCHEMA
        )
        segments = _extract_segments(pieces, _find_shared_anchors(anchors, group_limit))
        partitioned = segments.repartition("group").sortWithinPartitions("group")
        runs = materialize(
            partitioned.mapInArrow(
                partial(_match_batches, window=min_bytes), _RUNS_SCHEMA
            ),
            "repeats",
        )
        matches.append(runs.filter("end IS NOT NULL").drop("content"))
        pieces = runs.filter("content IS NOT NULL").drop("end")
        if pieces.isEmpty():
            return reduce(DataFrame.union, matches)


def _find_anchors(batches: Batches, window: int, size: int, seed: int) -> Batches:
    for chunk in split_batches(batches, "content", MEBIBYTE):
        data, offsets = to_bytes_and_offsets(chunk["content"])
        run_starts, anchors = minimizer_runs(data, window, size, seed)
        starts = np.sort(np.concatenate([run_starts, offsets[:-1]]))
        row_idx = np.searchsorted(offsets[:-1], starts, "right") - 1
        ends = np.minimum(
            np.append(starts[1:], len(data)) + window - 1, offsets[row_idx + 1]
        )
        has_full_window = ends - starts >= window
        starts, ends, row_idx = (
            starts[has_full_window],
            ends[has_full_window],
            row_idx[has_full_window],
        )
        anchors = anchors[np.searchsorted(run_starts, starts, "right") - 1]
        # In periodic text an anchor recurs every few bytes. Merge those segments before shuffling.
        changes = np.diff([row_idx, anchors, starts // window], prepend=-1)
        first_idx = np.flatnonzero(changes.any(axis=0))
        occurrences = np.diff(first_idx, append=len(starts))
        yield pa.record_batch(
            {
                **{name: chunk[name].take(row_idx[first_idx]) for name in _PIECE_KEY},
                "anchor": anchors[first_idx],
                "offset": starts[first_idx] - offsets[row_idx[first_idx]],
                "size": ends[first_idx + occurrences - 1] - starts[first_idx],
                "occurrences": occurrences,
            }
        )


def _find_shared_anchors(anchors: DataFrame, group_limit: int) -> DataFrame:
    """Collect each piece's segments that have a non-unique anchor, with their assigned groups."""
    counts = (
        anchors.groupBy("anchor")
        .agg(F.sum("occurrences").alias("count"))
        .filter("count > 1")
    )
    n_salts = F.ceil(F.col("count") / group_limit)
    group = F.xxhash64(
        "anchor", F.pmod(F.xxhash64("piece", "offset", "anchor"), n_salts)
    )
    segment = F.struct(
        "offset", "size", group.alias("group"), (n_salts > 1).alias("is_crowded")
    )
    shared_anchors = skew_join(anchors, counts, ["anchor"])
    segments_by_piece = shared_anchors.groupBy(*_PIECE_KEY).agg(
        F.collect_set(segment).alias("segments")
    )
    return materialize(segments_by_piece, "segments")


def _extract_segments(pieces: DataFrame, segments_by_piece: DataFrame) -> DataFrame:
    joined = pieces.dropDuplicates(_PIECE_KEY).join(segments_by_piece, _PIECE_KEY)
    return joined.select(*DOC_KEY, "start", "content", F.inline("segments")).select(
        *DOC_KEY,
        "group",
        "is_crowded",
        (F.col("start") + F.col("offset")).alias("start"),
        F.substring("content", F.col("offset") + 1, F.col("size")).alias("content"),
    )


def _match_batches(batches: Batches, window: int) -> Batches:
    """Yield runs of matched suffixes with `end` set, and unresolved runs with `content` set."""
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        groups = rows["group"].to_numpy()
        boundaries = np.unique(np.searchsorted(groups, groups[::_SEGMENTS_PER_ARRAY]))
        if runs := [
            _match_segments(rows[start:end], window)
            for start, end in pairwise(boundaries)
        ]:
            yield pa.concat_batches(runs)
        pending = rows[boundaries[-1] :]
    if pending is not None:
        yield _match_segments(pending, window)


def _match_segments(segments: pa.RecordBatch, window: int) -> pa.RecordBatch:
    segments = segments.sort_by([(name, "ascending") for name in [*DOC_KEY, "start"]])
    data, offsets = to_bytes_and_offsets(segments["content"])
    suffixes = concat_ranges(offsets[:-1], np.diff(offsets) - window + 1)
    is_matched = (
        longest_previous_factors(*suffix_array(data, suffixes, window), window) > 0
    )

    row_idx = np.repeat(np.arange(len(segments)), np.diff(offsets) - window + 1)
    run_starts = np.flatnonzero(np.diff(2 * row_idx + is_matched, prepend=-1))
    sizes = np.diff(run_starts, append=len(suffixes)) + window - 1
    should_emit = (
        is_matched[run_starts] | np.asarray(segments["is_crowded"])[row_idx[run_starts]]
    )
    run_starts = run_starts[should_emit]
    sizes = sizes[should_emit]
    row_idx, is_matched = row_idx[run_starts], is_matched[run_starts]
    start = (
        segments["start"].to_numpy()[row_idx] + suffixes[run_starts] - offsets[row_idx]
    )
    retry_sizes = np.where(is_matched, 0, sizes)
    content = to_binary_array(
        data[concat_ranges(suffixes[run_starts], retry_sizes)],
        sizes_to_offsets(retry_sizes),
    )
    return pa.record_batch(
        {
            **{name: segments[name].take(row_idx) for name in DOC_KEY},
            "start": start,
            "end": pa.array(start + sizes, mask=~is_matched),
            "content": pc.if_else(is_matched, None, content),
        }
    )


def _remove_spans(batches: Batches) -> Batches:
    for chunk in split_batches(batches, "content", 4 * MEBIBYTE):
        data, offsets = to_bytes_and_offsets(chunk["content"])
        row_idx, start, end = _merge_spans(chunk["spans"], offsets)
        keep_mask = np.ones(len(data), bool)
        keep_mask[concat_ranges(offsets[row_idx] + start, end - start)] = False
        n_removed = np.bincount(row_idx, end - start, len(chunk)).astype(np.int64)
        spans = pa.StructArray.from_arrays([start, end], ["start", "end"])
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed": to_list_array(
                    spans, np.bincount(row_idx, minlength=len(chunk))
                ),
                "kept": to_binary_array(
                    data[keep_mask], offsets - sizes_to_offsets(n_removed)
                ),
            }
        )


def _merge_spans(spans: pa.ListArray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans per row, returning row indices, starts and ends."""
    row_idx = np.repeat(np.arange(len(spans)), spans.value_lengths().fill_null(0))
    # Leave a one-byte gap between rows so that spans never merge across documents.
    base_offsets = offsets[row_idx] + row_idx
    starts, ends = (
        np.sort(field.to_numpy() + base_offsets) for field in spans.flatten().flatten()
    )
    is_start = starts > np.append(-1, ends)[:-1]
    is_end = np.roll(is_start, -1)
    return (
        row_idx[is_start],
        (starts - base_offsets)[is_start],
        (ends - base_offsets)[is_end],
    )
