"""Operators that prepare a text corpus for training language models.

They read only their documented columns, so extra columns are safe regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy and Arrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
