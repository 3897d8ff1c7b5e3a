"""Sequential Python reference implementations for results that are hard to express in SQL."""

import bz2
import gzip
import json
import math
import re
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import datetime, timedelta
from functools import cache
from itertools import pairwise

import pyarrow.parquet as pq

from tests.helpers import EPOCH, collect_dicts
from tickloom.schemas import TICK_FIELDS


@cache
def table(folder: str, name: str) -> list[dict]:
    return collect_dicts(pq.read_table(f"{folder}/{name}.parquet"))


def group_by(rows: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def is_finite(value: float | None) -> bool:
    return value is not None and math.isfinite(value)


def filter_valid_ticks(ticks: Iterable[dict]) -> list[dict]:
    """Return ticks with a timestamp and a finite ask, sorted by `ts` and `seq`."""
    valid_ticks = (row for row in ticks if row["ts"] and is_finite(row["ask"]))
    return sorted(valid_ticks, key=lambda row: (row["ts"], row["seq"]))


def filter_priced_ticks(ticks: Iterable[dict]) -> list[dict]:
    return [
        row
        for row in filter_valid_ticks(ticks)
        if row["ask"] > 0 and row["symbol"] is not None
    ]


def group_ticks_by_symbol_and_day(ticks: Iterable[dict]) -> dict:
    deduplicated = {row["seq"]: row for row in filter_priced_ticks(ticks)}.values()
    return group_by(deduplicated, lambda row: (row["symbol"], row["ts"].date()))


def window_start(timestamp: datetime, seconds: float) -> datetime:
    return timestamp - (timestamp - EPOCH) % timedelta(seconds=seconds)


def compute_ohlcv(sorted_ticks: list[dict]) -> tuple:
    asks = [row["ask"] for row in sorted_ticks]
    close = next(
        row["ask"] for row in sorted_ticks if row["ts"] == sorted_ticks[-1]["ts"]
    )
    return asks[0], max(asks), min(asks), close, len(asks)


def build_bars(ticks: Iterable[dict], seconds: float = 300) -> list[tuple]:
    """Return (start, open, high, low, close, volume, symbol) in time order."""
    groups = group_by(
        filter_valid_ticks(ticks),
        lambda row: (window_start(row["ts"], seconds), row["symbol"]),
    )
    return [
        (start, *compute_ohlcv(rows), symbol)
        for (start, symbol), rows in groups.items()
    ]


def build_bars_by_symbol(ticks: Iterable[dict], seconds: float = 300) -> dict:
    return group_by(
        build_bars(filter_priced_ticks(ticks), seconds), lambda bar: bar[-1]
    )


def range_bars(ticks: Iterable[dict], ratio: float = 1.002) -> list[tuple]:
    result = []
    for (symbol, day), series in group_ticks_by_symbol_and_day(ticks).items():
        bar_index, bar_ticks = 0, []
        for row in series:
            bar_ticks.append(row)
            ohlcv = compute_ohlcv(bar_ticks)
            is_complete = ohlcv[1] >= ohlcv[2] * ratio
            if is_complete or row is series[-1]:
                result.append(
                    (
                        symbol,
                        day,
                        bar_index,
                        bar_ticks[0]["ts"],
                        row["ts"],
                        *ohlcv,
                        is_complete,
                    )
                )
                bar_index, bar_ticks = bar_index + 1, []
    return result


def thinned(ticks: Iterable[dict], tolerance: float = 0.001) -> list[tuple]:
    result = []
    for series in group_ticks_by_symbol_and_day(ticks).values():
        reference_ask = None
        for row in series:
            if (
                reference_ask is None
                or row is series[-1]
                or abs(row["ask"] - reference_ask) > tolerance * reference_ask
            ):
                reference_ask = row["ask"]
                result.append((row["seq"], row["symbol"], row["ts"], reference_ask))
    return result


def heikin_ashi(ticks: Iterable[dict]) -> list[tuple]:
    result = []
    for symbol, series in build_bars_by_symbol(ticks).items():
        body = series[0][1], series[0][4]
        for start, open_, high, low, close, *_ in series:
            body = sum(body) / 2, (open_ + high + low + close) / 4
            result.append(
                (start, symbol, body[0], max(high, *body), min(low, *body), body[1])
            )
    return result


def exponential_moving_average(
    values: Iterable[float | None], alpha: float
) -> list[float | None]:
    result, ema = [], None
    for value in values:
        if value is not None:
            ema = value if ema is None else alpha * value + (1 - alpha) * ema
        result.append(ema)
    return result


def smoothed_indicators(ticks: Iterable[dict]) -> list[tuple]:
    result = []
    for series in build_bars_by_symbol(ticks).values():
        starts, _, highs, lows, closes, _, symbols = zip(*series)
        prev_closes = closes[:1] + closes
        true_ranges = [
            max(high, c) - min(low, c) for high, low, c in zip(highs, lows, prev_closes)
        ]
        avg_gains = exponential_moving_average(
            (max(curr - prev, 0.0) for prev, curr in pairwise(closes)), 1 / 14
        )
        avg_losses = exponential_moving_average(
            (max(prev - curr, 0.0) for prev, curr in pairwise(closes)), 1 / 14
        )
        rsi_values = [
            100 * gain / (gain + loss) if gain + loss else None
            for gain, loss in zip(avg_gains, avg_losses)
        ]
        averages = (
            exponential_moving_average(closes, 2 / 13),
            exponential_moving_average(closes, 2 / 27),
            exponential_moving_average(true_ranges, 1 / 14),
        )
        result += zip(starts, symbols, *averages, [None, *rsi_values])
    return result


def convert_to_home_currency(
    ticks: Iterable[dict], instruments: Iterable[dict], home_currency: str
) -> list[tuple]:
    pairs = {row["symbol"]: (row["base_ccy"], row["quote_ccy"]) for row in instruments}
    daily_bars = build_bars(
        (row for row in filter_priced_ticks(ticks) if row["symbol"] in pairs), 86_400
    )
    result = []
    for day, bars in group_by(daily_bars, lambda bar: bar[0].date()).items():
        conversions, level, hops = {}, {home_currency: (1.0, 0, None)}, 0
        while level:
            conversions |= level
            frontier, level, hops = level, {}, hops + 1
            for *_, close, _, symbol in sorted(bars, key=lambda bar: bar[-1]):
                base, quote = pairs[symbol]
                if quote in frontier and base not in conversions:
                    level.setdefault(base, (close * frontier[quote][0], hops, symbol))
                if base in frontier and quote not in conversions:
                    level.setdefault(quote, (frontier[base][0] / close, hops, symbol))
        result += [
            (day, currency, *conversion) for currency, conversion in conversions.items()
        ]
    return result


def evaluate_garch(
    returns: list[float], alpha, beta, log: Callable = math.log
) -> tuple:
    """Return the loss and the one-step variance forecast; `alpha` and `beta` may be arrays."""
    variance = mean_square = sum(ret * ret for ret in returns) / len(returns)
    loss = 0.0
    for ret in returns:
        loss = loss + log(variance) + ret * ret / variance
        variance = (
            mean_square * (1 - alpha - beta) + alpha * ret * ret + beta * variance
        )
    return loss / len(returns), variance


def decode_file_lines(
    name: str, payload: bytes, compression: str = "auto"
) -> list[str] | None:
    """Decompress and decode a file into lines, or return None if it is corrupt."""
    decoders = {
        "gz": gzip.decompress,
        "bz2": bz2.decompress,
        "deflate": zlib.decompress,
    }
    extension = "gz" if compression == "gzip" else name.rpartition(".")[2]
    if extension in decoders and not payload:
        return None
    try:
        lines = re.split("\r?\n", decoders.get(extension, bytes)(payload).decode())
    except (EOFError, OSError, ValueError, zlib.error):
        return None
    return lines if lines[-1] else lines[:-1]


def parse_tick(line: str, file_type: str) -> dict | str:
    """Parse a line into `ts`, `ask`, `bid`, `volume` and `symbol`, or return a rejection reason."""
    field_names = (*TICK_FIELDS, "symbol")
    if not line:
        return "blank"
    if file_type == "csv":
        if line.count(",") != 4:
            return "field_count"
        fields = dict(zip(field_names, line.split(",")))
    elif not isinstance(fields := _parse_strict_json(line), dict):
        return "not_object"
    if not fields.keys() >= set(field_names):
        return "missing_key"
    values = [
        _time(fields["timestamp"]),
        *(_parse_decimal(fields[name]) for name in TICK_FIELDS[1:]),
    ]
    if None in values:
        return f"bad_{field_names[values.index(None)]}"
    return dict(zip(("ts", *field_names[1:]), [*values, fields["symbol"]]))


def build_bars_from_archives(
    archives: Iterable[dict], compression: str = "auto"
) -> list[tuple]:
    ticks = []
    for archive in archives:
        lines = (
            decode_file_lines(archive["file_name"], archive["payload"], compression)
            or []
        )
        for line_index, line in enumerate(lines):
            if isinstance(row := parse_tick(line, "csv"), dict):
                ticks.append(row | {"seq": (archive["file_name"], line_index)})
    return [(str(start), *rest) for start, *rest in build_bars(ticks)]


def _parse_strict_json(text: str):
    try:
        return json.loads(text, parse_float=str, parse_int=str, parse_constant=int)
    except ValueError:
        return None


def _time(text) -> datetime | None:
    pattern = r"(\d{4})(\d\d)(\d\d) (\d\d)(\d\d)(\d\d)(\d{1,6})"
    if not (isinstance(text, str) and (match := re.fullmatch(pattern, text, re.ASCII))):
        return None
    try:
        return datetime(*map(int, match.groups()[:6]), int(match[7].ljust(6, "0")))
    except ValueError:
        return None


def _parse_decimal(text) -> float | None:
    pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    is_decimal = isinstance(text, str) and re.fullmatch(pattern, text, re.ASCII)
    return float(text) if is_decimal and math.isfinite(float(text)) else None
