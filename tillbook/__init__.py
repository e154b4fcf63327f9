"""Tillbook: analytics for weekly store-by-department sales, written for Apache Spark.

``sources`` reads and writes tables, ``functions`` provides column expressions, ``operators`` provides
DataFrame transformations, and ``plans`` and ``streaming`` compose them into runnable jobs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Serialize the few NumPy helpers into the task closures so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
