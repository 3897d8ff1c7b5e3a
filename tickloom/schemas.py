"""Schemas for the tables and files that the library reads and writes."""

# Tick and bar fields in file order. In both layouts, the instrument field comes after these.
TICK_FIELDS = ("timestamp", "ask", "bid", "volume")
BAR_FIELDS = ("timestamp", "open", "high", "low", "close", "volume")

PRICES = ("open", "high", "low", "close")
OHLCV = (*PRICES, "volume")

# `seq` increases in capture order. Rows with the same `seq` are duplicates.
TICKS = (
    "seq bigint, ts timestamp, ask double, bid double, volume double, symbol string,"
    " feed string, recv_epoch double, load_date date"
)
CORRECTIONS = (
    "fix_id bigint, seq bigint, fix_type string, new_ask double, new_bid double,"
    " issued_at timestamp"
)
INSTRUMENTS = (
    "symbol string, asset_class string, base_ccy string, quote_ccy string, tz_name string,"
    " day_end_minute int"
)
SERIES_BARS = "timestamp timestamp, open double, high double, low double, close double, volume bigint"
BARS = f"{SERIES_BARS}, symbol string"
LINES = "line_id bigint, file_name string, line_text string"
ARCHIVES = "file_name string, payload binary"
