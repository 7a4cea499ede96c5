"""Preparation of text corpora for language-model training: cleaning, deduplication and mixing.

Every operator takes and returns DataFrames. Unused columns pass through unchanged, and output
columns overwrite input columns with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
