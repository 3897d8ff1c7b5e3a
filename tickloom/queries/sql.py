"""Shared DuckDB SQL fragments for the reference statements defined alongside the queries.

`us` is always a tick's timestamp in epoch microseconds.
"""

from collections.abc import Sequence

TIMED_TICKS = "(SELECT *, epoch_us(ts) AS us FROM ticks WHERE ts IS NOT NULL)"
USABLE_TICKS = f"(SELECT * FROM {TIMED_TICKS} WHERE isfinite(ask))"
PRICED_TICKS = f"(SELECT * FROM {USABLE_TICKS} WHERE ask > 0 AND symbol IS NOT NULL)"
LISTED_TICKS = f"(SELECT * FROM {PRICED_TICKS} JOIN instruments USING (symbol))"

DAY = "make_timestamp(us)::DATE"
TIME_SPAN_AGGREGATES = (
    "make_timestamp(min(us)) AS open_ts, make_timestamp(max(us)) AS close_ts"
)
ROLLUP_AGGREGATES = (
    'arg_min("open", "timestamp") AS "open", max(high) AS high, min(low) AS low,'
    ' arg_max("close", "timestamp") AS "close", sum(volume)::BIGINT AS volume'
)
ARRIVAL_MICROS = """
    CASE WHEN recv_epoch BETWEEN -62135596800 AND 253402300799
         THEN floor(recv_epoch)::BIGINT * 1000000
              + round((recv_epoch - floor(recv_epoch)) * 1e6)::BIGINT END"""
FILE_ORDER = "file_name, line_id"

_TICK_KEYS = ("timestamp", "ask", "bid", "volume", "symbol")
_BAR_KEYS = ("timestamp", "open", "high", "low", "close", "volume", "symbol")


def start(seconds: float, micros_expr: str = "us") -> str:
    """Return SQL for the start of the epoch-aligned window containing a timestamp."""
    window_us = round(seconds * 1_000_000)
    return f"make_timestamp({micros_expr} - ({micros_expr} % {window_us} + {window_us}) % {window_us})"


def ohlcv(price: str = "ask", ties: str = "seq") -> str:
    """Return SQL for a bar's OHLCV aggregates."""
    return (
        f'first({price} ORDER BY us, {ties}) AS "open", max({price}) AS high, min({price}) AS low,'
        f' first({price} ORDER BY us DESC, {ties}) AS "close", count(*) AS volume'
    )


def bars(
    ticks: str = USABLE_TICKS,
    seconds: float = 300,
    more: str = "symbol",
    price: str = "ask",
    ties: str = "seq",
) -> str:
    """Return SQL to aggregate ticks into bars, with extra keys and aggregates from `more`."""
    columns = filter(
        None, [f'{start(seconds)} AS "timestamp"', ohlcv(price, ties), more]
    )
    return f"(SELECT {', '.join(columns)} FROM {ticks} GROUP BY ALL)"


def rollup_bars(source_bars: str, seconds: float, more: str = "symbol") -> str:
    """Return SQL to roll bars up to a larger window, with extra keys and aggregates from `more`."""
    window_start = start(seconds, 'epoch_us("timestamp")')
    return f"""(
        SELECT begins AS "timestamp", * EXCLUDE (begins)
        FROM (SELECT {window_start} AS begins, {ROLLUP_AGGREGATES}, {more} FROM {source_bars} GROUP BY ALL))"""


def format_bars(relation: str, time_format: str = "%Y-%m-%d %H:%M:%S") -> str:
    """Return SQL to select bars with the timestamp formatted as a string."""
    return f"""SELECT * REPLACE (strftime("timestamp", '{time_format}') AS "timestamp")
        FROM {relation}"""


def parse_decimal(expr: str) -> str:
    """Return SQL to parse a decimal string as a finite double, or null if it is invalid."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    value = f"try_cast({expr} AS DOUBLE)"
    return f"if(regexp_full_match({expr}, '{pattern}') AND isfinite({value}), {value}, NULL)"


def fields(lines: str, file_type: str, keys: Sequence[str] = _TICK_KEYS) -> str:
    """Return SQL to split lines into string fields `f`, with structural errors in `misshapen`."""
    if file_type == "csv":
        return f"""(
            SELECT *, string_split(line_text, ',') AS f,
                CASE WHEN line_text = '' THEN 'blank'
                     WHEN len(f) <> {len(keys)} THEN 'field_count' END AS misshapen
            FROM {lines})"""
    # Use the last occurrence of a duplicate JSON key. A lookup by name would return the first.
    last_key_index = "-list_position(list_reverse(json_keys(document)), wanted)"
    return f"""(
        SELECT *,
            [json_extract_string(document, '$.*')[{last_key_index}] FOR wanted IN {list(keys)}] AS f,
            CASE WHEN line_text = '' THEN 'blank'
                 WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
                 WHEN NOT list_has_all(json_keys(document), {list(keys)}) THEN 'missing_key'
            END AS misshapen
        FROM (SELECT *, try_cast(line_text AS JSON) AS document FROM {lines}))"""


def tick_lines(lines: str, file_type: str, with_symbol: bool = True) -> str:
    """Return SQL to parse tick lines into typed fields, with any validation error in `reason`."""
    keys = _TICK_KEYS if with_symbol else _TICK_KEYS[:-1]
    return f"""(
        SELECT *,
            CASE WHEN regexp_full_match(f[1], '[0-9]{{8}} [0-9]{{7,12}}')
                 THEN epoch_us(try_strptime(f[1][:15], '%Y%m%d %H%M%S'))
                      + try_cast(rpad(f[1][16:], 6, '0') AS BIGINT) END AS us,
            {parse_decimal("f[2]")} AS ask, {parse_decimal("f[3]")} AS bid, {parse_decimal("f[4]")} AS volume,
            f[5] AS symbol,
            coalesce(misshapen,
                CASE WHEN us IS NULL THEN 'bad_timestamp' WHEN ask IS NULL THEN 'bad_ask'
                     WHEN bid IS NULL THEN 'bad_bid' WHEN volume IS NULL THEN 'bad_volume'
                END) AS reason
        FROM {fields(lines, file_type, keys)})"""


def valid_ticks(lines: str, file_type: str, with_symbol: bool = True) -> str:
    """Return SQL to parse tick lines into typed fields and keep only the valid rows."""
    return f"(SELECT * FROM {tick_lines(lines, file_type, with_symbol)} WHERE reason IS NULL)"


def bar_lines(lines: str, file_type: str) -> str:
    """Return SQL to parse one-minute bar lines into typed fields with a `valid` flag."""
    return f"""(
        SELECT file_name, line_id,
            CASE WHEN regexp_full_match(f[1], '[0-9]{{4}}-..-.. ..:..:00')
                 THEN try_strptime(f[1], '%Y-%m-%d %H:%M:%S') END AS "timestamp",
            {parse_decimal("f[2]")} AS "open", {parse_decimal("f[3]")} AS high,
            {parse_decimal("f[4]")} AS low, {parse_decimal("f[5]")} AS "close",
            CASE WHEN regexp_full_match(f[6], '[0-9]{{1,9}}')
                 THEN try_cast(f[6] AS BIGINT) END AS volume,
            f[7] AS symbol,
            misshapen IS NULL AND "timestamp" IS NOT NULL
                AND "open" + high + low + "close" + volume IS NOT NULL AS "valid"
        FROM {fields(lines, file_type, _BAR_KEYS)})"""


def supplier_bars(lines: str, file_type: str) -> str:
    """Return SQL to deduplicate one-minute bars, keeping the last valid line for each."""
    return f"""(
        SELECT * EXCLUDE (file_name, line_id, "valid") FROM {bar_lines(lines, file_type)}
        WHERE "valid"
        QUALIFY row_number() OVER (
            PARTITION BY symbol, "timestamp" ORDER BY file_name DESC, line_id DESC) = 1)"""
