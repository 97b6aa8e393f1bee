"""Weekly sell-through forecasting per retailer and product, on Apache Spark.

`plans` and `streaming` contain the runnable jobs. They are built from `operators` (DataFrame to
DataFrame), `functions` (Column to Column), `models` and `sources`.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few executor-side helpers by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
