"""Prepare web text for language-model training: filtering, deduplication, mixing and encoding.

Each operator reads only its specified input columns, so extra columns never affect it, regardless
of their names. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
