"""Data-mining jobs on Spark: itemsets, similarity joins, rating prediction, graph communities,
clustering with outliers and stream sketches.

The few grouped pandas functions the jobs run are pickled by value, so executors need only
PySpark, pandas and NumPy, not an installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
