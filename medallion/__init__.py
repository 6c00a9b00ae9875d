"""Medallion: Spark-native building blocks for a tested monthly data warehouse.

Raw monthly Parquet files land in a lax landing table, are cleaned into a
typed and conformed silver layer with a quarantine of rejected rows, and feed
a star schema whose facts are reconciled with the silver layer by data checks.

Subpackages:

* ``functions``  -- column expressions (text, numbers, time, keys).
* ``sources``    -- drift-tolerant Parquet scans, lineage stamps, catalogs.
* ``operators``  -- DataFrame operators: bounded broadcast joins, skew-safe
  duplicate ranking, data checks, incremental period sinks.
* ``plans``      -- the trip warehouse composed from those operators:
  bronze, silver and gold models, reports, the check suite and the jobs.
* ``streaming``  -- Structured Streaming variants of the loads and counters.
"""

__version__ = "0.1.0"
