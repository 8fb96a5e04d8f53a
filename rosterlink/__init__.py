"""Link, enrich and consolidate rosters of player names with Spark DataFrames."""

import sys

from pyspark import cloudpickle

# Pickle by value so that the few Python helpers used in tasks are serialized with them. Executors
# then need NumPy and PyArrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
