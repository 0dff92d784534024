"""Preparing text corpora for training language models.

Each module holds one operator that takes and returns DataFrames; ``queries``
applies them to a folder of tables. Nothing else in the library imports this
subpackage.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with the job, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
