"""Annotate, prepare and evaluate speech archives with Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle helpers by value with each task, so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
