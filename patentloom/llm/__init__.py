"""Operators that prepare a text corpus for language-model training.

Each operator takes DataFrames, reads only the specified columns, and returns its own output
columns, so other input columns cannot cause name collisions.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
