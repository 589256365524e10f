"""Spark market data pipelines that aggregate trades into candles, compute indicators and forecast prices."""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Serialize the few functions that run in Python workers by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
