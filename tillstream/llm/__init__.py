"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Other columns
are ignored unless an operator uses them explicitly, so they cannot collide with output columns.
Operators with a ``carry`` argument pass those input columns through to the result.
"""

import sys

from pyspark import cloudpickle

# Pickle helpers by value with the task closure, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
