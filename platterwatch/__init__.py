"""Drive fleet reliability on Spark: load daily SMART reports and learn which drives fail, when and why."""

import sys

from pyspark import cloudpickle

from platterwatch.plans.load import LoadHalted, load, load_database
from platterwatch.schema import SchemaTooNew
from platterwatch.session import build_session
from platterwatch.sinks.claims import StoreBusy
from platterwatch.sinks.store import Store

__all__ = [
    "LoadHalted",
    "SchemaTooNew",
    "Store",
    "StoreBusy",
    "build_session",
    "load",
    "load_database",
]

# Pickle the few functions that run in Python tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
