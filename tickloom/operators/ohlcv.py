"""The open/high/low/close/volume (OHLCV) aggregation shared by all bar types.

A *partial bar* aggregates a subset of a bar's ticks and can be merged with others in any order. It
has `high`, `low`, `volume` and two structs, `first_tick` and `last_tick`, whose fields are ordered
so that `min` selects the right tick: time in microseconds (negated in `last_tick`), tie-break
columns, then price. On equal timestamps, the tick captured first is used for both open and close.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnOrName, to_column
from tickloom.functions.times import window_micros, window_start
from tickloom.plans.joins import lookup_join
from tickloom.plans.workspace import checkpoint

# Maps each partial bar field to the aggregate function that merges it.
PARTIAL_AGGREGATES = {
    "first_tick": F.min,
    "last_tick": F.min,
    "high": F.max,
    "low": F.min,
    "volume": F.sum,
}


@dataclass(frozen=True, eq=False)
class TickColumns:
    """Column mapping for reading a table's rows as ticks.

    Ticks with equal timestamps are ordered by `tie_break`, then `sequence`, then price, ascending.

    Attributes:
        time: A timestamp column.
        price: A column or any expression, such as the mid price.
        tie_break: Columns of any sortable type.
        sequence: A non-null integer column that, together with `tie_break`, is unique except for
            duplicate ticks. None if there is no such column; ticks are then scanned twice.
    """

    time: str = "ts"
    price: ColumnOrName = "ask"
    tie_break: tuple[str, ...] = ()
    sequence: str | None = "seq"


DEFAULT_TICK_COLUMNS = TickColumns()


def partial_schema(tie_break_ddl: str = "seq bigint") -> str:
    """Return the DDL schema of stored partial bars, given the tie-break and sequence column DDL."""
    tick_type = f"struct<rank bigint, {tie_break_ddl}, price double>"
    return (
        f"timestamp timestamp, symbol string, first_tick {tick_type}, last_tick {tick_type},"
        " high double, low double, volume bigint"
    )


def single_tick_bar(columns: TickColumns = DEFAULT_TICK_COLUMNS) -> list[Column]:
    """Return the column expressions that convert each tick into a single-tick partial bar."""
    price = to_column(columns.price).cast("double")
    micros = F.unix_micros(columns.time)
    tie_breakers = [*columns.tie_break, *filter(None, [columns.sequence])]
    return [
        _ranked_tick(micros, tie_breakers, price).alias("first_tick"),
        _ranked_tick(-micros, tie_breakers, price).alias("last_tick"),
        price.alias("high"),
        price.alias("low"),
        price.isNotNull().cast("long").alias("volume"),
    ]


def build_partial_bars(
    ticks: DataFrame,
    window_seconds: float,
    keys: Sequence[str],
    columns: TickColumns = DEFAULT_TICK_COLUMNS,
    totals: Mapping[str, Column] | None = None,
    measures: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate ticks into a few partial bars per `keys` and window, which starts at `timestamp`.

    `totals` are extra columns summed per bar, and `measures` are any other named aggregates.
    Ticks with a null price are excluded from OHLCV but still contribute to `totals`.

    Spark uses a sort aggregate when the aggregation buffer holds structs. To keep this pass a
    hash aggregate, a tick's offset in its window and the low bits of its sequence number are packed
    into one long. The high bits and the tie-break columns, which rarely vary within a bar, are
    added to the grouping key instead and resolved by `merge_bars`.
    """
    price = to_column(columns.price).cast("double")
    micros = F.unix_micros(columns.time)
    aggregates = [
        F.max(price).alias("high"),
        F.min(price).alias("low"),
        F.count(price).alias("volume"),
        *(F.sum(amount).alias(name) for name, amount in (totals or {}).items()),
        *measures,
    ]
    if columns.sequence is None:
        return _aggregate_with_boundary_ticks(
            ticks, window_seconds, keys, columns, aggregates
        )

    width_micros = window_micros(window_seconds)
    sequence_bits = 63 - width_micros.bit_length()
    mask = F.lit((1 << sequence_bits) - 1)
    offset = F.pmod(micros, F.lit(width_micros))
    sequence = F.col(columns.sequence).cast("long")
    low_bits = sequence.bitwiseAND(mask)
    open_key = F.when(price.isNotNull(), F.shiftleft(offset, sequence_bits) + low_bits)
    close_key = F.when(
        price.isNotNull(), F.shiftleft(-offset, sequence_bits) + low_bits
    )

    boundary_aggregates = {
        "_earliest": F.min(open_key),
        "_latest": F.min(close_key),
        "_open": F.min_by(price, open_key),
        "_close": F.min_by(price, close_key),
    }
    packed = ticks.groupBy(
        (micros - offset).alias("_start"),
        (sequence - low_bits).alias("_high_bits"),
        *dict.fromkeys([*keys, *columns.tie_break]),
    ).agg(
        *(expr.alias(name) for name, expr in boundary_aggregates.items()), *aggregates
    )

    def unpack_tick(packed_key: str, base_rank: Column, tick_price: str) -> Column:
        seq = (F.col("_high_bits") + F.col(packed_key).bitwiseAND(mask)).alias(
            columns.sequence
        )
        rank = base_rank + F.shiftright(packed_key, sequence_bits)
        return _ranked_tick(rank, [*columns.tie_break, seq], F.col(tick_price))

    return packed.select(
        F.timestamp_micros("_start").alias("timestamp"),
        *keys,
        unpack_tick("_earliest", F.col("_start"), "_open").alias("first_tick"),
        unpack_tick("_latest", -F.col("_start"), "_close").alias("last_tick"),
        *packed.columns[-len(aggregates) :],
    )


def _aggregate_with_boundary_ticks(
    ticks: DataFrame,
    window_seconds: float,
    keys: Sequence[str],
    columns: TickColumns,
    aggregates: Sequence[Column],
) -> DataFrame:
    """Hash-aggregate all but open and close, then look up each bar's earliest and latest ticks."""
    start = window_start(columns.time, window_seconds).alias("timestamp")
    priced_ts = F.when(to_column(columns.price).isNotNull(), F.col(columns.time))
    time_bounds = F.array(F.min(priced_ts), F.max(priced_ts)).alias("_ends")
    bars = checkpoint(ticks.groupBy(start, *keys).agg(time_bounds, *aggregates))
    boundary_keys = bars.select(*keys, F.explode("_ends")).select(
        F.xxhash64("*").alias("_instant")
    )
    keyed_ticks = ticks.withColumn("_instant", F.xxhash64(*keys, columns.time))
    boundary_ticks = lookup_join(keyed_ticks, boundary_keys, ["_instant"], "left_semi")
    boundary_ticks = boundary_ticks.select(
        start, *keys, *single_tick_bar(columns)
    ).drop("volume")
    return boundary_ticks.unionByName(bars.drop("_ends"), allowMissingColumns=True)


def merge_bars(
    partials: DataFrame, keys: Sequence[ColumnOrName], *measures: Column
) -> DataFrame:
    """Merge partial bars into one bar per `keys`, with any additional aggregates in `measures`.

    The result has `open`, `close`, `open_ts` and `close_ts`, and can itself be merged again.
    """
    aggregates = [merge(name).alias(name) for name, merge in PARTIAL_AGGREGATES.items()]
    return with_open_and_close(partials.groupBy(*keys).agg(*aggregates, *measures))


def with_open_and_close(partials: DataFrame) -> DataFrame:
    """Add the price and timestamp of the first and last ticks as top-level columns."""
    return partials.selectExpr(
        "*",
        "first_tick.price AS open",
        "last_tick.price AS close",
        "timestamp_micros(first_tick.rank) AS open_ts",
        "timestamp_micros(-last_tick.rank) AS close_ts",
    )


def _ranked_tick(
    rank: Column, tie_breakers: Sequence[ColumnOrName], price: Column
) -> Column:
    return F.when(
        price.isNotNull(),
        F.struct(rank.alias("rank"), *tie_breakers, price.alias("price")),
    )
