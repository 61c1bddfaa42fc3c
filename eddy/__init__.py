"""Event analytics on Spark: windows, rankings, joins, lateness, timers and
sequence detection over event tables and streams."""

import sys

from pyspark import cloudpickle

# Python functions of this package (mapInPandas bodies, per-key processors)
# are shipped to executors by value, so workers need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
