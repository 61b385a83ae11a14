"""farebox: trip and fare analytics on Apache Spark.

The library turns two feeds of taxi records -- trips (the movement of a ride)
and fares (its payment) -- into one clean ``rides`` table and answers
questions about demand, revenue, tipping, unusual trips and driver and vehicle
activity. Every step is a ``DataFrame -> DataFrame`` function built from
Spark's own operators, so the same code runs on a laptop or on a cluster.

Layout:

* ``farebox.schemas``      -- the fixed record layouts.
* ``farebox.sources``      -- readers for Parquet tables and CSV files, the CSV writer.
* ``farebox.functions``    -- column expressions shared by the analyses.
* ``farebox.operators``    -- reusable relational building blocks (cleaning,
  joins, ranking, skew-safe ordered scans, graph components, sketches).
* ``farebox.plans``        -- the analyses themselves, grouped by subject.
* ``farebox.models``       -- MLlib models over rides.
* ``farebox.streaming``    -- Structured Streaming versions of the pipeline.
* ``farebox.jobs``         -- ready-to-run jobs that read a folder of tables.
"""

__version__ = "0.1.0"
