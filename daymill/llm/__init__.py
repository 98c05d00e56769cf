"""Corpus preparation for language model training: extraction, filtering, deduplication, mixing and packing."""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
