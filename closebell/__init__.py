"""End-of-day market data loading and momentum screening on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy kernels by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
