"""Operators that prepare training text: scoring, de-duplication, decontamination, tokenising and search.

Task functions of this package are pickled by value, so that executors run
them without having the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
