"""Hierarchical time-series forecasting on Spark.

``plans`` contains the batch jobs that read and write data, ``operators`` the DataFrame
transformations they use, ``models`` the forecasting models, ``streaming`` the streaming jobs and
``queries`` predefined analyses over a directory of tables.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Pickle functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
