"""Banking data jobs on Apache Spark.

``functions`` contains column expressions, ``operators`` skew-resistant DataFrame transformations,
``sources`` readers and persisted tables, and ``plans`` and ``streaming`` the batch and streaming
jobs built on them. ``jobs`` is the registry of jobs that can be run by name.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
