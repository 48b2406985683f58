"""Word statistics and cell-tower clustering on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
