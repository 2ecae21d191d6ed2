"""Text corpus preparation for language model training: filtering, deduplication, mixing and archiving."""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need numpy and pyarrow but not this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
