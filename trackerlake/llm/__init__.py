"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface on DataFrames; ``jobs``
applies them to the tables of a source folder.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with their code, so the
# package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
