"""Tillhouse: a retail lakehouse on Apache Spark, from raw feeds to validated tables and reports."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize task functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
