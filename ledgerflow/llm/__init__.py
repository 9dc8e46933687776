"""Operators that prepare text corpora for language-model training.

Functions of this package that run in Spark tasks are sent along with the
tasks, so executors need the libraries they use but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
