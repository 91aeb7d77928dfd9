"""Training data preparation for language models: filtering, deduplication, mixing, formatting and packing.

Every operator takes DataFrames and settings. ``queries`` binds them to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle the executor-side helpers by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
