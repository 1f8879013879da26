"""A PySpark stock exchange data warehouse that turns raw feeds into validated tables and analytics."""

import sys

from pyspark import cloudpickle

# Serialize the few functions that run inside tasks by value, so executors
# do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
