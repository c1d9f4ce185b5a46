"""Operators that prepare a text corpus for training language models. Nothing else in the library depends on them."""

import sys

from pyspark import cloudpickle

# Pickle these operators by value so that executors only need the third-party packages installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
