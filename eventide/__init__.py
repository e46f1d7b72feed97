"""eventide: keyed event analytics on Spark DataFrames.

Plain functions from DataFrame to DataFrame for sensor telemetry, orders and
prose: running aggregates per key, jump alerts, threshold routing, time and
count windows, watermarks with late-row capture, word counts and SQL
leaderboards, plus file, message-bus and JDBC connectors.  Every function
builds a lazy Spark plan; nothing is pulled to the driver.

The package's own functions that run inside tasks (pandas state functions,
user-function wrappers) are shipped to executors by value, so executors need
PySpark, pandas and numpy but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
