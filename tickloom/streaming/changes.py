"""Change log tables whose cost per micro-batch is proportional to the data changed.

Each batch appends its changes without rewriting existing data. Changes are merged on read, and
each day's small appends are periodically compacted. Rows are partitioned by UTC day and sorted by
five-minute slot, so that a batch can read only the slots it affects.
"""

from collections.abc import Callable, Collection
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import DAY, FIVE_MINUTES, bucket_key, utc_date
from tickloom.sinks.table import StoredTable

SLOT_SECONDS = FIVE_MINUTES
MOST_APPENDS = 16

_EPOCH = date(1970, 1, 1)


class ChangeLog:
    """A merge-on-read table partitioned by `time`. `fold` must be commutative and associative."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        time: Column,
        settings: dict,
        fold: Callable[[DataFrame], DataFrame],
    ):
        schema = f"{schema}, slot bigint, day date"
        settings = settings | {"slot": SLOT_SECONDS}
        self._table = StoredTable(
            spark, folder, schema, settings=settings, sorted_by=["slot"]
        )
        self._time, self._fold = time, fold

    @property
    def is_empty(self) -> bool:
        """Whether the log contains no changes. This check does not scan any rows."""
        return not self._table.partitions

    def slots_of(self, rows: DataFrame) -> set[int]:
        """Return the distinct time slots in `rows`."""
        return set(
            rows.agg(F.collect_set(bucket_key(self._time, SLOT_SECONDS))).first()[0]
        )

    def within(self, rows: DataFrame, slots: Collection[int]) -> DataFrame:
        """Filter `rows` to the given slots."""
        return (
            self._filed(rows).filter(_build_slot_predicate(slots)).select(*rows.columns)
        )

    def read(self, slots: Collection[int] | None = None) -> DataFrame:
        """Return the current rows in the given slots, or in all slots by default."""
        if slots is None:
            return self._current(self._table.read())
        days = {slot * SLOT_SECONDS // DAY for slot in slots}
        log_df = self._table.read(
            day for day in self._table.partitions if _to_epoch_day(day) in days
        )
        return self._current(log_df.filter(_build_slot_predicate(slots)))

    def read_from(self, slot: int) -> DataFrame:
        """Return the current rows in `slot` and all later slots."""
        min_day = slot * SLOT_SECONDS // DAY
        log_df = self._table.read(
            day for day in self._table.partitions if _to_epoch_day(day) >= min_day
        )
        return self._current(log_df.filter(F.col("slot") >= slot))

    def append(self, changes: DataFrame, batch_id: int) -> None:
        """Append a batch's changes idempotently, skipping a replay of the last committed batch."""
        last_batch_id = self._table.progress.get("batch", -1)
        if batch_id < last_batch_id:
            raise ValueError(
                f"The table is at batch {last_batch_id}: the stream's progress has been lost"
            )
        if batch_id > last_batch_id:
            self._table.append(self._filed(changes), batch=batch_id)
            self._table.compact(
                MOST_APPENDS, lambda rows: self._filed(self._folded(rows))
            )

    def _filed(self, rows: DataFrame) -> DataFrame:
        slot = bucket_key(self._time, SLOT_SECONDS)
        return rows.withColumns({"slot": slot, "day": utc_date(self._time)})

    def _folded(self, log_df: DataFrame) -> DataFrame:
        return self._fold(log_df.drop("slot", "day"))

    def _current(self, log_df: DataFrame) -> DataFrame:
        return self._folded(log_df)


class RetractableRows(ChangeLog):
    """Distinct rows that later batches may retract. Each change inserts or retracts a full row."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        time: Column,
        settings: dict,
    ):
        super().__init__(
            spark,
            folder,
            f"{schema}, change bigint",
            time,
            settings,
            _aggregate_net_changes,
        )

    def revise(self, old_df: DataFrame, new_df: DataFrame, batch_id: int) -> None:
        """Replace `old_df`, a subset of the current rows, with `new_df`, writing only the diff."""
        inserts_df = new_df.select(*old_df.columns).withColumn("change", F.lit(1))
        self.append(
            _aggregate_net_changes(
                inserts_df.union(old_df.withColumn("change", F.lit(-1)))
            ),
            batch_id,
        )

    def _current(self, log_df: DataFrame) -> DataFrame:
        return self._folded(log_df).drop("change")


def _aggregate_net_changes(changes: DataFrame) -> DataFrame:
    grouped = changes.groupBy(*changes.drop("change").columns)
    return grouped.agg(F.sum("change").alias("change")).filter("change <> 0")


def _build_slot_predicate(slots: Collection[int]) -> str:
    """Build the slot predicate as SQL, since `isin` makes one JVM call per value."""
    return f"slot IN ({', '.join(map(str, slots))})" if slots else "false"


def _to_epoch_day(day: str) -> int:
    return (date.fromisoformat(day) - _EPOCH) // timedelta(days=1)
