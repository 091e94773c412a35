"""Ingestion, analytics, search and linked data for a catalogue of educational videos, on PySpark.

``plans`` and ``streaming`` contain the runnable jobs. They are composed from ``sources`` (readers and writers),
``operators`` (DataFrame transformations), ``models`` (text models) and ``functions`` (column expressions).
"""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side helpers by value, so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
