"""Operators that prepare text, pages and vectors as training data for language models."""

import sys

from pyspark import cloudpickle

# Functions of this package run inside Spark tasks; ship them by value so an
# executor does not need it installed to run them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
