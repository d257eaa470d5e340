"""Operators that prepare a text corpus for language-model training.

Each operator takes a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless documented
otherwise, it returns one row per input row, preserving all input columns and adding its result
columns. A result column replaces an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
