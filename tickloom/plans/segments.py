"""Segmentation of price series at breakouts, the ticks where the price leaves a band.

Each breakout determines the next band, so the scan is sequential, but a large series can still be
processed in parallel with exact results. For any incoming band, a chunk's first breakout is a tick
that sets a new low or high within the chunk, and everything after it is independent of that band.
This allows three steps:

1. compute each chunk's end state for each of its few candidate first breakouts;
2. scan these summaries once per series to find each chunk's actual incoming band;
3. segment each chunk's ticks starting from that band.

Series that fit in one chunk need only the last step. Column and method names call a breakout a cut.
"""

from bisect import bisect_left
from collections.abc import Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.numbers import floor_divide
from tickloom.plans.pieces import ChunkedSeries

Band = tuple[float, float]

_TICKS_PER_ARRAY = 16_384
_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_SEGMENT_SCHEMA = (
    "segment bigint, open_ts timestamp, close_ts timestamp, open double, high double, low double,"
    " close double, volume bigint, end_seq bigint, end_ask double, is_cut boolean, is_last boolean"
)


class BandRule(Protocol):
    """Detects breakouts from the lowest and highest price in a range of ticks."""

    initial: Band

    def breaks(self, band: Band, low: float, high: float) -> bool:
        """Return whether a range with this low and high contains a breakout."""

    def absorb(self, band: Band, low: float, high: float) -> Band:
        """Return the updated band after a range with no breakout."""

    def restart(self, price: float) -> Band:
        """Return the new band after a breakout at this price."""

    def breaks_any_band(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return a mask of the ranges wide enough to contain a breakout regardless of the band."""


def split_into_segments(chunks: ChunkedSeries, rule: BandRule) -> DataFrame:
    """Deduplicate and segment series of `ts`, `seq` and `ask`. No series may span two days.

    A segment runs up to and including a breakout, or to the end of its series.

    Returns:
        One row per `piece` and `segment` (numbered from 0 per series) with the series keys, an
        OHLCV bar with `open_ts` and `close_ts`, the `end_seq` and `end_ask` of its last tick, and
        whether that tick is a breakout (`is_cut`) or the last in the series (`is_last`).
    """
    packed_df = _pack_ticks(chunks.labelled)
    if chunks.split_rows is None:
        packed_df = packed_df.withColumn("inherited", F.lit(None).cast("int"))
    else:
        summaries = _summarise_chunks(chunks.split_rows, rule)
        packed_df = packed_df.join(
            _compute_incoming_states(summaries, rule), "piece", "left"
        )

    def build_segments(chunk: pa.Table) -> pa.Table:
        return _segment_chunk(chunk, rule)

    segments = packed_df.groupBy("piece").applyInArrow(
        build_segments, f"{_chunk_key_schema(packed_df)}, {_SEGMENT_SCHEMA}"
    )
    return segments.select("piece.series.*", "*")


def _segment_chunk(chunk: pa.Table, rule: BandRule) -> pa.Table:
    """Split one chunk into segments, starting from its incoming band."""
    incoming = chunk["inherited"][0].as_py()
    incoming = incoming or {"band": rule.initial, "cuts": 0, "is_final": True}
    micros, seq_numbers, asks = _unpack_ticks(chunk)
    tree = _PriceSegmentTree(asks, rule)
    breakouts = []
    breakout, band = tree.next_cut(0, tuple(incoming["band"]))
    while breakout is not None:
        breakouts.append(breakout)
        breakout, band = tree.next_cut(breakout + 1, band)

    ends = np.unique([*breakouts, len(asks) - 1])
    starts = np.append(0, ends[:-1] + 1)
    segment_indices = np.arange(len(ends))
    close_indices = np.maximum(starts, np.searchsorted(micros, micros[ends]))
    segments = {
        "piece": chunk["piece"].take(np.zeros_like(segment_indices)),
        "segment": incoming["cuts"] + segment_indices,
        "open_ts": pa.array(micros[starts], _TIMESTAMP_TYPE),
        "close_ts": pa.array(micros[ends], _TIMESTAMP_TYPE),
        "open": asks[starts],
        "high": np.maximum.reduceat(asks, starts),
        "low": np.minimum.reduceat(asks, starts),
        "close": asks[close_indices],
        "volume": ends - starts + 1,
        "end_seq": seq_numbers[ends],
        "end_ask": asks[ends],
        "is_cut": segment_indices < len(breakouts),
        "is_last": (segment_indices == segment_indices[-1]) & incoming["is_final"],
    }
    return pa.table(segments)


def _pack_ticks(ticks: DataFrame) -> DataFrame:
    """Pack each chunk's ticks into short arrays, which transfer to Python much faster than rows."""
    array_id = floor_divide(F.col("_row"), _TICKS_PER_ARRAY).alias("pack")
    indexed_df = ticks.repartition("piece").withColumn(
        "_row", F.monotonically_increasing_id()
    )
    return indexed_df.groupBy("piece", array_id).agg(
        F.collect_list(F.unix_micros("ts")).alias("micros"),
        F.collect_list("seq").alias("seq"),
        F.collect_list("ask").alias("ask"),
    )


def _unpack_ticks(chunk: pa.Table) -> list[np.ndarray]:
    """Return a chunk's timestamps, sequence numbers and asks, sorted and deduplicated."""
    columns = [
        pc.list_flatten(chunk[name]).to_numpy() for name in ("micros", "seq", "ask")
    ]
    order = np.lexsort(columns[1::-1])
    seq_numbers = columns[1][order]
    order = order[np.append(True, seq_numbers[1:] != seq_numbers[:-1])]
    return [values[order] for values in columns]


def _chunk_key_schema(df: DataFrame) -> str:
    return df.select("piece").schema.toDDL()


class _PriceSegmentTree:
    """Segment tree of a chunk's min and max prices over aligned ranges of 2, 4, 8, ... ticks.

    Finding the next breakout takes time logarithmic in its distance, rather than linear.
    """

    def __init__(self, prices: np.ndarray, rule: BandRule):
        self._rule = rule
        lows = highs = prices
        self._levels = [(lows, highs)]
        while len(lows) > 1:
            offsets = np.arange(0, len(lows), 2)
            lows = np.minimum.reduceat(lows, offsets)
            highs = np.maximum.reduceat(highs, offsets)
            self._levels.append((lows, highs))

    def next_cut(self, position: int, band: Band) -> tuple[int | None, Band]:
        """Return the first breakout index at or after `position` (or None) and the updated band."""
        rule = self._rule
        num_ticks = len(self._levels[0][0])
        level, max_level = 0, len(self._levels) - 1
        while position < num_ticks:
            lows, highs = self._levels[level]
            index = position >> level
            low, high = lows.item(index), highs.item(index)
            if not rule.breaks(band, low, high):
                band = rule.absorb(band, low, high)
                position += 1 << level
                if index % 2 and level < max_level:
                    level += 1
            elif level:
                level = max_level = level - 1
            else:
                return position, rule.restart(low)
        return None, band


def _enumerate_end_states(prices: np.ndarray, rule: BandRule) -> dict[str, list]:
    """List the running extremes, final band and breakout count per candidate first breakout."""
    lows = np.minimum.accumulate(prices)
    highs = np.maximum.accumulate(prices)
    is_new_extreme = (lows[1:] < lows[:-1]) | (highs[1:] > highs[:-1])
    is_candidate = is_new_extreme & ~rule.breaks_any_band(lows[:-1], highs[:-1])
    candidates = np.flatnonzero(np.concatenate([[True], is_candidate])).tolist()

    tree = _PriceSegmentTree(prices, rule)
    end_states = {}
    for candidate in candidates:
        # Scans from different candidates converge quickly, so reuse memoized end states.
        path = []
        breakout = candidate
        band = rule.restart(prices.item(candidate))
        while breakout is not None and breakout not in end_states:
            path.append(breakout)
            breakout, band = tree.next_cut(breakout + 1, band)
        band, num_breakouts = end_states.get(breakout, (band, 0))
        for count, visited in enumerate(reversed(path), start=num_breakouts + 1):
            end_states[visited] = band, count
    return {
        "lows": lows[candidates].tolist(),
        "highs": highs[candidates].tolist(),
        "bands": [end_states[candidate][0] for candidate in candidates],
        "cuts": [end_states[candidate][1] for candidate in candidates],
    }


def _summarise_chunks(ticks: DataFrame, rule: BandRule) -> DataFrame:
    def summarise(chunk: pa.Table) -> pa.Table:
        end_states = _enumerate_end_states(_unpack_ticks(chunk)[-1], rule)
        return pa.table(
            {"piece": chunk["piece"][:1]} | {k: [v] for k, v in end_states.items()}
        )

    schema = (
        f"{_chunk_key_schema(ticks)}, lows array<double>, highs array<double>,"
        " bands array<array<double>>, cuts array<bigint>"
    )
    return _pack_ticks(ticks).groupBy("piece").applyInArrow(summarise, schema)


def _lookup_end_state(
    band: Band, summary: pa.StructScalar, rule: BandRule
) -> tuple[Band, int]:
    """Look up a chunk's final band and breakout count, given its incoming `band`."""
    extremes = np.column_stack([summary["lows"].values, summary["highs"].values])
    index = bisect_left(
        extremes, True, key=lambda low_high: rule.breaks(band, *low_high)
    )
    if index == len(extremes):
        return rule.absorb(band, *extremes[-1]), 0
    return tuple(summary["bands"][index].as_py()), summary["cuts"][index].as_py()


def _compute_incoming_states(summaries: DataFrame, rule: BandRule) -> DataFrame:
    """Scan each series' summaries in order to get the incoming state (`inherited`) per `piece`."""

    def propagate_state(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        series = None
        band = rule.initial
        num_breakouts = 0
        for batch in batches:
            bands, counts = [], []
            for summary in batch.to_struct_array():
                if summary["piece"]["series"] != series:
                    series = summary["piece"]["series"]
                    band = rule.initial
                    num_breakouts = 0
                bands.append(band)
                counts.append(num_breakouts)
                band, chunk_breakouts = _lookup_end_state(band, summary, rule)
                num_breakouts += chunk_breakouts
            yield pa.record_batch(
                {"piece": batch["piece"], "band": bands, "cuts": counts}
            )

    schema = f"{_chunk_key_schema(summaries)}, band array<double>, cuts bigint"
    sorted_df = summaries.repartition(F.col("piece.series")).sortWithinPartitions(
        "piece"
    )
    is_final = F.col("piece") == F.max("piece").over(Window.partitionBy("piece.series"))
    incoming = F.struct("band", "cuts", is_final.alias("is_final"))
    return sorted_df.mapInArrow(propagate_state, schema).select(
        "piece", incoming.alias("inherited")
    )
