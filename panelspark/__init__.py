"""Panel construction, treatment assignment, matching and difference-in-differences on Spark."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers by value with their tasks, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
