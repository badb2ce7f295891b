"""Records, standings and pairings of Swiss-system tournaments on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run in tasks by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
