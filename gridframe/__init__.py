"""Spark jobs for hourly power-grid feature tables, load forecasts and feed quality checks."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers that run in tasks by value, so executors don't need gridframe installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
