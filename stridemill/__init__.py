"""Stridemill: profile, segment and screen wearable motion-sensor readings on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle helpers by value into task closures, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
