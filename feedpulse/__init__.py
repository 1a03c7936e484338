"""Ingest, sentiment, topic and engagement analytics for feeds of social posts, on Spark."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need it installed. They still need NumPy and PyArrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
