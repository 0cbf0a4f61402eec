"""Operators that prepare text for language model training: filtering, deduplication, tokenization and packing.

Functions that run inside tasks are pickled by value, so executors do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
