"""Historical bar table with backfills for late-arriving ticks and restatements for corrections."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import (
    DAY,
    FIVE_MINUTES,
    add_seconds,
    utc_date,
    window_start,
)
from tickloom.operators.cleaning import with_corrections
from tickloom.operators.resample import resample
from tickloom.operators.ticks import is_late, filter_usable_ticks
from tickloom.plans.joins import lookup_join
from tickloom.plans.workspace import checkpoint
from tickloom.schemas import BARS
from tickloom.sinks.table import StoredTable

_SCHEMA = f"{BARS}, day date"


class BarHistory:
    """A table of finalized bars per symbol, partitioned by UTC day.

    Backfills and restatements rebuild bars from their ticks, so both are idempotent.
    """

    def __init__(
        self, spark: SparkSession, path: str, window_seconds: float = FIVE_MINUTES
    ):
        self._table = StoredTable(
            spark, path, _SCHEMA, settings={"window": window_seconds}
        )
        self._window_seconds = window_seconds

    def read(self) -> DataFrame:
        return self._table.read().drop("day")

    def build(self, ticks: DataFrame) -> None:
        """Overwrite the entire table with bars built from `ticks`."""
        bars = resample(ticks, self._window_seconds, "symbol")
        self._table.replace(self._table.partitions, _with_day(bars))

    def backfill(self, ticks: DataFrame) -> DataFrame:
        """Rebuild, from all of `ticks`, the partitions with ticks loaded after their event date.

        Returns:
            The bars containing late ticks, with their previous `old_close` and `old_volume`.
        """
        usable = filter_usable_ticks(ticks).withColumn("day", self._day_of_bar())
        days = self._table.partitions_of(usable.filter(is_late()))
        totals = {"late_ticks": is_late().cast("int")}
        rebuilt = resample(
            self._on_days(usable, days), self._window_seconds, "symbol", totals=totals
        )
        rebuilt = checkpoint(rebuilt)
        existing = self._table.read(days).select(
            _null_safe_bar_key(),
            F.col("close").alias("old_close"),
            F.col("volume").alias("old_volume"),
        )
        self._table.replace(days, _with_day(rebuilt))
        changed = (
            rebuilt.filter("late_ticks > 0")
            .select("*", _null_safe_bar_key())
            .join(existing, "bar", "left")
        )
        return changed.drop("bar", "late_ticks").fillna(0, "old_volume")

    def restate(self, ticks: DataFrame, corrections: DataFrame) -> None:
        """Update, insert or delete the bars affected by tick corrections.

        `ticks` must cover complete bars, and `corrections` must include every correction to date
        for those ticks. Affected bars are identified first, so only their ticks are aggregated.
        """
        ticks = ticks.filter(F.col("ts").isNotNull()).select(
            "seq", "ts", "ask", "symbol"
        )
        bar_start = window_start("ts", self._window_seconds).alias("timestamp")
        ticks = ticks.withColumns(
            {"bar": F.struct(bar_start, "symbol"), "day": self._day_of_bar()}
        )
        ticks_to_correct = lookup_join(
            ticks, corrections.select("seq").distinct(), ["seq"], "left_semi"
        )
        affected_bars = checkpoint(ticks_to_correct.select("bar", "day").distinct())
        days = self._table.partitions_of(affected_bars)
        affected_bars = affected_bars.select("bar")
        affected_ticks = lookup_join(
            self._on_days(ticks, days), affected_bars, ["bar"], "left_semi"
        )
        rebuilt = resample(
            with_corrections(affected_ticks, corrections),
            self._window_seconds,
            "symbol",
        )
        existing = self._table.read(days).select("*", _null_safe_bar_key())
        unaffected_bars = existing.join(affected_bars, "bar", "left_anti").drop("bar")
        self._table.replace(days, unaffected_bars.unionByName(_with_day(rebuilt)))

    def _day_of_bar(self) -> Column:
        return utc_date(window_start("ts", self._window_seconds))

    def _on_days(self, ticks: DataFrame, days: list[str]) -> DataFrame:
        """Filter to ticks whose bars start on `days`, with a time range for predicate pushdown."""
        if not days:
            return ticks.limit(0)
        first_day, last_day = (
            F.lit(f"{day} 00:00:00Z").cast("timestamp") for day in (days[0], days[-1])
        )
        in_range = F.col("ts").between(
            first_day, add_seconds(last_day, DAY + self._window_seconds)
        )
        return ticks.filter(
            in_range & F.col("day").isin([F.lit(day).cast("date") for day in days])
        )


def _with_day(bars: DataFrame) -> DataFrame:
    return bars.withColumn("day", utc_date("timestamp"))


def _null_safe_bar_key() -> Column:
    """Build the join key as a struct so that null symbols compare equal."""
    return F.struct("timestamp", "symbol").alias("bar")
