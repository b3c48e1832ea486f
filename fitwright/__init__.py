"""Predictive analytics on Spark DataFrames, from raw records to model evaluation and serving.

``functions`` contains column expressions, ``operators`` reusable DataFrame transformations and
models, ``sources`` file and record formats, ``plans`` batch jobs, and ``streaming`` streaming
jobs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task-side helpers by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
