"""Text corpus preparation for language model training: extraction, filtering, deduplication and mixing."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
