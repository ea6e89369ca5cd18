"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames and a ``*_job(spark, root)`` function that
applies it to the landed tables below ``root``. Words are maximal runs of characters other
than space, tab, line feed, vertical tab, form feed and carriage return.
"""

import sys

from pyspark import cloudpickle

# Functions travel to executors by value, so workers need not be able to import the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
