"""Spark-native analytics for cumulative counters published as repeated snapshots.

Two families of data are handled:

* district case counters, loaded from zipped CSV snapshots, reduced to one value
  per day, differenced and summed over trailing and rolling windows (incidence);
* regional vaccination progress timelines, compared across 7- and 28-day periods
  and extrapolated to a completion date (forecast).

Every operator is a ``DataFrame -> DataFrame`` function built on Spark's public
API; the ``plans`` package wires them into ready-to-run jobs over stored tables.
"""

__all__ = ["functions", "operators", "plans", "schemas", "session", "sources", "streaming"]
