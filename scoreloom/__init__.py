"""Customer scoring on Spark, from raw spreadsheets to predictions with explanations and fairness audits."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle this package's functions by value so they are shipped with each task. Executors then need
# NumPy and PyArrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
