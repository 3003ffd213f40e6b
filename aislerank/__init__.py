"""Product recommendations from click and purchase logs, built on Spark DataFrames."""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Pickle task functions by value, so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
