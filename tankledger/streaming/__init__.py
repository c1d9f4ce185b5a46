"""Incremental jobs that resume from their last checkpoint."""

import sys

from pyspark import cloudpickle

# Pickle state update functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
