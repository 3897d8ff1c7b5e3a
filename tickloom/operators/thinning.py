"""Downsample ticks for charts and storage, with a bounded error in the price path."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tickloom.operators.series import chunk_daily_series
from tickloom.plans.segments import Band, split_into_segments


def thin(
    ticks: DataFrame, tolerance: float = 0.001, piece_rows: int | None = None
) -> DataFrame:
    """Retain only ticks whose relative change from the last retained ask exceeds `tolerance`.

    The first and last tick of each symbol and UTC date are always retained.
    """
    if not 0 <= tolerance < 1:
        raise ValueError(f"The tolerance must be at least 0 and below 1: {tolerance!r}")
    segments = split_into_segments(
        chunk_daily_series(ticks, piece_rows), _DeadBandRule(tolerance)
    )
    retained_segments = segments.filter("is_cut OR is_last")
    return retained_segments.selectExpr(
        "end_seq AS seq", "symbol", "close_ts AS ts", "end_ask AS ask"
    )


@dataclass(frozen=True)
class _DeadBandRule:
    """Deadband filter that stores the last retained ask as both bounds of the band.

    The band starts at 0, so the first ask always exceeds the tolerance.
    """

    tolerance: float
    initial: Band = (0.0, 0.0)

    def breaks(self, band: Band, low: float, high: float) -> bool:
        reference_ask = band[0]
        return (
            max(high - reference_ask, reference_ask - low)
            > self.tolerance * reference_ask
        )

    def absorb(self, band: Band, low: float, high: float) -> Band:
        return band

    def restart(self, price: float) -> Band:
        return price, price

    def breaks_any_band(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        rounding_margin = 1 + 1e-9
        return (
            high * (1 - self.tolerance) > low * (1 + self.tolerance) * rounding_margin
        )
