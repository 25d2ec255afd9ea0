"""Operators that prepare a text corpus for training language models.

Each module implements one DataFrame operator; ``queries`` applies them to a folder of tables.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's functions by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
