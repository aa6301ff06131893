"""Operators that prepare a text corpus for training language models.

Each operator takes DataFrames and returns a DataFrame; ``jobs`` applies them to a directory of corpus
tables. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
