"""Operators that turn a text corpus into training data for language models.

A corpus is a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise, an operator returns one row
per input row, including duplicates and rows with nulls, and preserves the other columns. An output column overwrites
any input column of the same name. Empty input gives an empty result with the usual schema. Texts are never truncated.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need only the third-party libraries installed, not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
