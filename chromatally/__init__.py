"""Colour statistics for large image collections, on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the numpy helpers by value so that this package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
