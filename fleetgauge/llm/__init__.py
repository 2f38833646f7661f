"""Operators that prepare a text corpus for language-model training.

They take and return DataFrames. A document is a row with an integer `doc_id` and a `text`.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
