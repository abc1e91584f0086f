"""chronoweave: event-stream analytics as plain PySpark DataFrame functions.

Every operator takes and returns DataFrames, so jobs compose with
``df.transform``.  Batch forms are built from Catalyst expressions,
joins, aggregates and windows; operators whose meaning depends on arrival
order (watermark clocks, running aggregates, count windows, as-of lookups)
share one skew-safe ordered scan (:mod:`chronoweave.operators.scan`).
Streaming forms live in :mod:`chronoweave.streaming`.
"""

import sys

from pyspark import cloudpickle

from chronoweave.context import build_session, work_dir

# Functions and classes of this package that run inside Python workers (Arrow
# passes, grouped functions, user-function wrappers) are shipped by value, so
# executors need only PySpark, not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["build_session", "work_dir"]
