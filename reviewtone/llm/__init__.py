"""Operators that turn a raw text corpus into training data for language models.

Unless documented otherwise, an operator reads only the ``doc_id`` and ``text`` columns, treats
null text as empty, and returns one row per input row, including duplicate rows and rows with
null ids. Empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
