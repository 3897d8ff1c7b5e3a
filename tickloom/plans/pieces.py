"""Window functions over series that are too long for one task.

`Window.partitionBy("symbol")` sends an instrument's entire history to a single task. This module
splits each series into consecutive chunks of bounded size. Windows are evaluated within chunks, and
only an aggregate or a few boundary rows per chunk are shuffled by series to propagate results
across chunk boundaries. The result matches that of a regular window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.numbers import floor_divide
from tickloom.functions.times import bucket_key

BARS_PER_CHUNK = 8_192
# The `part` value of a slot that was small enough not to need splitting.
UNSPLIT = -1


@dataclass(frozen=True)
class ChunkedSeries:
    """Series that have been split into chunks.

    Attributes:
        labelled: The rows with their chunk key, `piece`, a struct of `series`, `slot` and `part`.
            Within a series, chunk keys sort in the same order as their rows.
        order: The sort columns of a series.
        distinct: Whether to deduplicate rows. If set, only duplicates may tie on `order`.
        split_rows: The labelled rows of the days that had to be split further, if any.
        totals: The `total` per `piece`, if precomputed during chunking. It must match the
            aggregate later requested through `with_total_before` or `with_running_max`.
    """

    labelled: DataFrame
    order: Sequence[str]
    distinct: bool = False
    split_rows: DataFrame | None = None
    totals: DataFrame | None = None

    @cached_property
    def rows(self) -> DataFrame:
        """The labelled rows, deduplicated if `distinct` is set, reusing the window sort.

        Because all columns are compared, every consumer of these rows can share one shuffle.
        """
        if not self.distinct:
            return self.labelled
        chunk_window = self._inside()
        names = self.labelled.drop("piece").columns
        equals_previous = [
            F.lag(name).over(chunk_window).eqNullSafe(F.col(name)) for name in names
        ]
        flagged_df = self.labelled.withColumn("_is_copy", reduce(and_, equals_previous))
        return flagged_df.filter("NOT _is_copy").drop("_is_copy")

    def with_neighbours(
        self,
        columns: Callable[[WindowSpec], Mapping[str, Column]],
        before: int = 0,
        after: int = 0,
    ) -> DataFrame:
        """Add window columns that read at most `before` preceding and `after` following rows.

        Rows whose window frame fits in their chunk are computed within it. The rest are computed
        over the boundary rows of all chunks in the series, which fully cover their frames.
        """
        chunk_window = self._inside()
        series_window = Window.partitionBy("piece.series").orderBy("piece", "_place")

        def frame_fits_chunk(preceding: int, following: int) -> Column:
            fits = F.row_number().over(chunk_window) > preceding
            return (
                fits & F.lead(F.lit(True), following, False).over(chunk_window)
                if following
                else fits
            )

        is_interior = frame_fits_chunk(before, after)
        interior_df = self.rows.withColumns(
            {**columns(chunk_window), "_settled": is_interior}
        ).filter("_settled")
        boundary_df = self.rows.withColumns(
            {
                "_settled": is_interior,
                "_place": F.row_number().over(chunk_window),
                "_near_cut": ~frame_fits_chunk(before + after, before + after),
            }
        ).filter("_near_cut")
        cross_chunk_df = boundary_df.withColumns(dict(columns(series_window))).filter(
            "NOT _settled"
        )
        return interior_df.unionByName(cross_chunk_df.drop("_place", "_near_cut")).drop(
            "piece", "_settled"
        )

    def with_total_before(
        self, name: str, amount: Column, whole: str | None = None
    ) -> DataFrame:
        """Add the exclusive running sum of `amount` and, optionally, the series total as `whole`."""
        chunk_sum = F.sum(amount).over(
            self._inside().rowsBetween(Window.unboundedPreceding, -1)
        )
        columns = {
            name: F.coalesce(chunk_sum, F.lit(0)) + F.coalesce("_earlier", F.lit(0))
        }
        if whole:
            columns[whole] = F.col("_whole")
        return self._with_carried(F.sum, amount, columns)

    def with_running_max(self, name: str, value: Column) -> DataFrame:
        """Add the running maximum of non-null `value` per series, including the current row."""
        chunk_max = F.max(value).over(
            self._inside().rowsBetween(Window.unboundedPreceding, 0)
        )
        return self._with_carried(
            F.max, value, {name: F.greatest(chunk_max, "_earlier")}
        )

    def _inside(self) -> WindowSpec:
        return Window.partitionBy("piece").orderBy(*self.order)

    def _with_carried(
        self,
        agg_func: Callable[[Column], Column],
        value: Column,
        columns: dict[str, Column],
    ) -> DataFrame:
        """Add `columns` using aggregates of prior chunks (`_earlier`) or the series (`_whole`)."""
        series_window = Window.partitionBy("piece.series").orderBy("piece")
        first = Window.unboundedPreceding
        last = Window.unboundedFollowing
        chunk_totals = self.totals or self.rows.groupBy("piece").agg(
            agg_func(value).alias("total")
        )
        total = agg_func(F.col("total"))
        cumulative_totals = chunk_totals.select(
            "piece",
            total.over(series_window.rowsBetween(first, -1)).alias("_earlier"),
            total.over(series_window.rowsBetween(first, last)).alias("_whole"),
        )
        joined_df = self.rows.join(cumulative_totals, "piece", "left")
        return joined_df.withColumns(columns).drop("piece", "_earlier", "_whole")


def chunk_bars(
    bars: DataFrame, window_seconds: float, bars_per_chunk: int = BARS_PER_CHUNK
) -> ChunkedSeries:
    """Chunk each symbol's bars by time range. One bar per window keeps the chunk size bounded."""
    slot = floor_divide(bucket_key("timestamp", window_seconds), bars_per_chunk)
    return ChunkedSeries(
        bars.withColumn("piece", chunk_key(["symbol"], slot)), ["timestamp"]
    )


def chunk_key(series_keys: Sequence[str], slot: Column) -> Column:
    """Return the `piece` struct for an unsplit slot of the series identified by `series_keys`."""
    part = F.lit(UNSPLIT).cast("long")
    return F.struct(
        F.struct(*series_keys).alias("series"), slot.alias("slot"), part.alias("part")
    )
