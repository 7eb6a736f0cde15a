"""Spark pipelines for ingestion, hourly consumption, forecasting and monitoring across a fleet of meters."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few numeric helpers that run in Python workers are serialized with their tasks.
# Executors need numpy and pyarrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
