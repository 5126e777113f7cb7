"""Preparing text for language-model training: cleaning, deduplication, mixing and packing."""

import sys

from pyspark import cloudpickle

# Tasks carry this package's code with them, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
