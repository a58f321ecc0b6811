"""Text preprocessing for language model training: extraction, filtering, deduplication, mixing and sharding.

Each module defines one operator that takes and returns DataFrames, and :mod:`tillwise.llm.jobs` applies them to the
tables in a data directory. Operators that add columns overwrite input columns of the same name and pass all other
columns through unchanged, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
