"""Passage datasets, text features and authorship models for large book collections, built on PySpark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task code by value so that this package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
