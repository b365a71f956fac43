"""Operators that turn a raw text corpus into training data for language models.

Spark partitions, joins and aggregates; per-text processing runs in NumPy over Arrow batches.
Task code is pickled by value, so executors need its third-party dependencies but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
