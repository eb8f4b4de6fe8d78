"""Retail customer analytics on Spark: sales reports, RFM segments, lifetime value and retention."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that executors can run the few NumPy helpers used in tasks without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
