"""Spark jobs for a medical-billing back office: claim reports, worklists, documents and feeds."""

import sys

from pyspark import cloudpickle

# Pickle helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
