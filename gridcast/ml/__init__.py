"""Regression on Spark: training, cross-validation, tuning, ensembles and model persistence.

Examples are rows with `features` (an array of doubles), `label` and, for training rows, `fold`.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
