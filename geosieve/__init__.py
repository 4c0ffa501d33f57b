"""geosieve: clean device location reports and monitor vendor file deliveries on Spark.

Two workloads share the package:

* **Ping cleaning** reads a table of location reports ("pings"), drops reports that fail
  basic quality tests, flags the rest as conflicted, late, stacked, duplicated, replayed,
  infected by a replay or teleporting, and produces a clean track for every device.
* **Inflow monitoring** attributes a listing of delivered objects to vendors and days,
  builds a daily ledger and reports vendors whose latest day is unusually low.

Every operator is a lazy ``DataFrame -> DataFrame`` function built from native Spark
expressions, so the whole job is planned by Catalyst and runs on the executors.
"""

__version__ = "0.1.0"
