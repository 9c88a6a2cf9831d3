"""DataFrame transformations that stay parallel under heavy key skew."""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side helpers by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
