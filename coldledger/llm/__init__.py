"""Text preprocessing for language model training: filtering, deduplication, mixing and packing.

Nothing else in the library imports this package. README.md in this folder describes the jobs.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
