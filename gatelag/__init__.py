"""Flight-delay profiling, reporting and forecasting on Apache Spark.

``functions`` contains column expressions, ``operators`` generic DataFrame transformations, ``sources``
readers and writers, and ``models`` the features and estimators. ``plans`` composes them into named
queries over a directory of tables; ``jobs`` and ``streaming`` contain the jobs that persist their results.
"""

import sys

from pyspark import cloudpickle

# Pickle the few NumPy helpers that run in tasks by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
