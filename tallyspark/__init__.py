"""Spark jobs for mobile-app usage, retail net sales, checkout arithmetic and image classification.

Every job is a plain DataFrame plan: scalar logic lives in :mod:`tallyspark.functions`,
reusable DataFrame steps in :mod:`tallyspark.operators`, readers and writers in
:mod:`tallyspark.sources`, the end-to-end jobs in :mod:`tallyspark.plans`, and the
incremental jobs in :mod:`tallyspark.streaming`.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions and classes of this package travel inside the tasks that use them, so Python
# workers run them whether or not the package is installed on the executors.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
