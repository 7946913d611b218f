"""Operators that prepare text corpora for training language models. Nothing else in the library depends on them."""

import sys

from pyspark import cloudpickle

# Serialize this package's code and models with each task, so executors need neither the package nor vocabulary files.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
