"""Text preprocessing for language-model training: extraction, filtering, deduplication, mixing and tokenisation."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with each task and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
