"""Operators that turn raw text into training data for language models.

They build on the library's general helpers; nothing else in the library depends on them.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
