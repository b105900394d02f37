"""coinflux: price time-series analytics on Spark.

Turns quote snapshots and keyed JSON topic records into a clean tick table and
answers questions about every coin at once: latest prices, percent changes over
fixed horizons by backward as-of lookup, recent history, display-ready report
rows, and streaming jobs that keep those answers current.

Layout:

- ``sources``   readers and writers for the tick table, the topic, snapshots
- ``functions`` column expressions (percent change, cutoffs, display labels)
- ``operators`` reusable DataFrame operators (tick cleaning, as-of, ranking)
- ``plans``     end-to-end DataFrame -> DataFrame queries
- ``streaming`` Structured Streaming jobs (ingest, live tables, state)
- ``jobs``      entry points taking ``(spark, folder)`` that read the tables
"""

__version__ = "0.1.0"
