"""Preparing text corpora for training language models, as Spark jobs.

Functions of this package that run in Python workers travel to the executors by value,
so executors need numpy and pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
