"""Operators that prepare text for training language models.

Each module holds one operator over plain DataFrames; ``queries`` applies them
to the tables ``documents``, ``labels``, ``benchmark`` and ``conversations``.
Python tasks get this package by value, so executors need not have it
installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
