"""Domain-agnostic DataFrame operators. Each gives exact results under any key skew."""

import sys

from pyspark import cloudpickle

# Pickle the few numpy helpers by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
