"""Retail transaction analytics on PySpark.

``functions`` provides column expressions and ``operators`` provides generic DataFrame operations.
``analyses`` applies both to invoice lines, ``sources`` handles I/O, ``plans`` and ``streaming`` define the
batch and streaming jobs, and ``queries`` runs each of them on a directory of tables.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the NumPy routines by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
