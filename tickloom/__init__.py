"""Resample price ticks into OHLCV bars and run related market data pipelines on Apache Spark."""

import sys

from pyspark import cloudpickle

from tickloom.jobs.convert import convert_deliveries, convert_tick_files
from tickloom.jobs.rebucket import rebucket_bar_files
from tickloom.operators.ohlcv import TickColumns
from tickloom.operators.resample import (
    ohlcv_by,
    present_bars,
    resample,
    resample_windows,
)
from tickloom.operators.rollups import rebucket
from tickloom.session import build_session
from tickloom.sinks.bar_files import publish_bars
from tickloom.sources.tick_files import FILE_TICKS, TickFiles

__all__ = [
    "FILE_TICKS",
    "TickColumns",
    "TickFiles",
    "build_session",
    "convert_deliveries",
    "convert_tick_files",
    "ohlcv_by",
    "present_bars",
    "publish_bars",
    "rebucket",
    "rebucket_bar_files",
    "resample",
    "resample_windows",
]

# Pickle the functions that run inside tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
