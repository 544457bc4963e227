"""PySpark jobs for data cleaning, reporting and document search in a financial back office."""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Pickle by value so the few helpers that run inside tasks are serialized with the task and
# executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
