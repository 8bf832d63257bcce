"""Corpus preparation for language-model training: cleaning, deduplication, mixing and packing.

Every operator takes DataFrames and returns a DataFrame; the modules can be used alone or as the
stages of ``corpus_pipeline.py``. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors by value, which then need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
