"""Clickstream analytics on Spark: predict which first-time visitors will return and make a purchase."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers used in tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
