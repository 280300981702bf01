"""Operators that prepare text for training language models.

Each module holds one operator with its own general interface, and a job of
``(spark, folder)`` that applies it to the tables of a folder. Nothing else in
the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Functions travel to the executors with each job, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
