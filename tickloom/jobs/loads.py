"""Incremental updates to a bar table from daily tick loads."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import FIVE_MINUTES, utc_date
from tickloom.operators.ohlcv import (
    PARTIAL_AGGREGATES,
    merge_bars,
    build_partial_bars,
    partial_schema,
    with_open_and_close,
)
from tickloom.operators.ticks import filter_usable_ticks
from tickloom.plans.workspace import checkpoint
from tickloom.schemas import BAR_FIELDS
from tickloom.sinks.publish import publish_table
from tickloom.sinks.table import StoredTable

_BAR_KEY = ("timestamp", "symbol")
_SOURCE_KEY = ("load_date", "feed")


def store_source_bars(
    ticks: DataFrame, path: str, window_seconds: float = FIVE_MINUTES
) -> DataFrame:
    """Publish and return partial bars for each load and feed, partitioned by `load_date`."""
    partials = build_partial_bars(
        filter_usable_ticks(ticks), window_seconds, ["symbol", *_SOURCE_KEY]
    )
    bars = merge_bars(partials, [*_BAR_KEY, *_SOURCE_KEY]).select(
        *_BAR_KEY, *PARTIAL_AGGREGATES, *_SOURCE_KEY
    )
    return publish_table(bars.hint("rebalance", "load_date"), path, ["load_date"])


def merge_source_bars(source_bars: DataFrame) -> DataFrame:
    """Merge per-source partial bars into consolidated bars across all sources."""
    bars = merge_bars(source_bars, _BAR_KEY, F.count("*").alias("partials"))
    return bars.select(*BAR_FIELDS, "symbol", "open_ts", "close_ts", "partials")


class IncrementalBars:
    """A table of bars per symbol that merges each tick load exactly once.

    Previously loaded ticks are never reread, and only affected day partitions are rewritten.
    """

    def __init__(
        self, spark: SparkSession, path: str, window_seconds: float = FIVE_MINUTES
    ):
        schema = f"{partial_schema()}, first_load date, last_load date, day date"
        self._table = StoredTable(
            spark, path, schema, settings={"window": window_seconds}
        )
        self._window_seconds = window_seconds

    @property
    def applied_loads(self) -> list[date]:
        return [
            date.fromisoformat(load) for load in self._table.progress.get("loads", [])
        ]

    def pending_loads(self, ticks: DataFrame) -> list[date]:
        """Return the `load_date` values of `ticks` that have not been applied, oldest first."""
        new_ticks = ticks.filter(~F.col("load_date").isin(self.applied_loads))
        return sorted(
            row.load_date for row in new_ticks.select("load_date").distinct().collect()
        )

    def apply(self, ticks: DataFrame, most_loads: int | None = None) -> list[date]:
        """Merge the oldest pending loads into the table in one commit, and return their dates."""
        loads = self.pending_loads(ticks)[:most_loads]
        if not loads:
            return []
        new_ticks = filter_usable_ticks(ticks.filter(F.col("load_date").isin(loads)))
        partials = build_partial_bars(
            new_ticks, self._window_seconds, ["symbol", "load_date"]
        )
        partials = checkpoint(partials.withColumn("day", utc_date("timestamp")))
        days = self._table.partitions_of(partials)
        load_date = F.col("load_date")
        updates = partials.withColumns(
            {"first_load": load_date, "last_load": load_date}
        ).drop("load_date")
        merged = merge_bars(
            self._table.read(days).unionByName(updates),
            [*_BAR_KEY, "day"],
            F.min("first_load").alias("first_load"),
            F.max("last_load").alias("last_load"),
        )
        self._table.replace(
            days, merged, loads=sorted(map(str, self.applied_loads + loads))
        )
        return loads

    def read(self) -> DataFrame:
        """Return the bars with the first and last load date that contributed to each."""
        bars = with_open_and_close(self._table.read())
        return bars.select(*BAR_FIELDS, "symbol", "first_load", "last_load")
