"""Text corpus preparation for language-model training: filtering, deduplication and tokenization.

Nothing else in gridcast depends on this package. Unless documented otherwise, each operator returns
its input rows with added columns, which overwrite input columns of the same name. Other columns
pass through regardless of their names, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
