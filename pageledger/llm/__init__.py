"""Operators that turn collected text into training data for language models.

Each module implements one DataFrame-to-DataFrame operator. ``queries`` applies them to a
directory of tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
