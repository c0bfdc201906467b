"""Customer risk scoring on Spark: from payments to features, labels, models and decisions."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the few Arrow UDFs by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
