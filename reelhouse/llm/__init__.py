"""Preparation of text corpora for training language models.

Each module holds one operator on DataFrames and the job that applies it to the tables
of a folder.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with their code, so that executors need Python and the
# libraries it imports, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
