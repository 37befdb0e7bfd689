"""Operators that turn a raw corpus into training data for language models; see README.md in this directory.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so the array code is serialized with each task and executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
