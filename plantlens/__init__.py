"""plantlens: manufacturing production and telemetry analytics on Spark.

The library turns raw plant feeds (piece declarations, production runs,
machine state events, sensor readings, maintenance orders and master data)
into the measures a plant team needs to find inefficiencies: output, scrap,
machine efficiency (OEE), reliability, loss costs, statistics, models and
report tables.  Everything is a DataFrame transformation planned by Catalyst.

Layout:

* ``sources``    declared schemas, readers and idempotent table writers
* ``functions``  Column-level helpers (text normalisation, calendars, ratios)
* ``operators``  reusable DataFrame operators (cleaning, intervals, as-of and
                 range joins, sequence scans, quantiles, statistics, OEE)
* ``plans``      the named analytical jobs, each ``job(spark, root) -> DataFrame``
* ``streaming``  Structured Streaming jobs over the event feeds
"""

import sys

from pyspark import cloudpickle

from plantlens.config import ANALYSIS_PERIOD, Period

# Ship the package's functions (pandas UDFs, grouped-map functions) to Python
# workers by value, so they run even where the package is not installed on
# the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["ANALYSIS_PERIOD", "Period"]
