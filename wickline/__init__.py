"""Market-candle analytics on Spark: ingest, indicators, barrier labels, walk-forward models and live feeds."""

import sys

from pyspark import cloudpickle

from wickline.operators.indicators import candle_features
from wickline.operators.labels import BarrierRule, barrier_outcomes, label_candles
from wickline.operators.series import BY_TIME
from wickline.session import build_session
from wickline.sources.table import Table

__all__ = [
    "BY_TIME",
    "BarrierRule",
    "Table",
    "barrier_outcomes",
    "build_session",
    "candle_features",
    "label_candles",
]

# Pickle the few functions that run in Python workers by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
