"""Training-data preparation over large text corpora: sharding, scoring, packing,
redaction, deduplication, mixing, quality rules and secret scans.

Each module holds one operator that takes and returns DataFrames; ``jobs`` applies the
operators to the tables in a folder.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package reach Python workers by value: workers need not have it installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
