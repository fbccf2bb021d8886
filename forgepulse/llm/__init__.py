"""Operators that prepare a text corpus for language-model training.

Input documents must have `doc_id` and `text` columns. Operators that annotate rows preserve all
other columns, overwriting any that share a name with an output column. Operators that return a
new table ignore the other columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
