"""Operators that prepare a text corpus for language-model training.

The tasks of these operators run in Python workers.  Registering the package
ships its functions by value, so executors need numpy, pandas and PyArrow but
not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
