"""Operators that prepare a text corpus for training a language model.

Documents are passed as a DataFrame with `doc_id` and `text` columns. Scoring and reporting operators ignore all other
columns and return their own schema. Filtering and rewriting operators preserve the input columns, regardless of their
names. All operators process texts of any length without truncation and return an empty result for empty input.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
