"""Operators that prepare document collections for language-model training.

Each module holds one operator as plain functions over DataFrames; ``jobs``
applies them to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Executors get the functions of this package with each task, so a cluster needs no installation of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
