"""quarry: Spark-native analytics for an online shop's raw data.

The package is organised the way a Spark job is:

* ``quarry.sources``   - reading the shop tables with declared schemas, and file round trips.
* ``quarry.functions`` - column expressions (normalisation, JSON, time, text, vectors).
* ``quarry.operators`` - reusable DataFrame -> DataFrame operators (dedup, as-of join,
  interval join, band join, grouping sets, ranking, running and trailing sums, chunking).
* ``quarry.plans``     - the named jobs, each ``(spark, root) -> DataFrame``.
* ``quarry.streaming`` - Structured Streaming forms of the event jobs.

Everything is expressed with the DataFrame API so that Catalyst can push filters and
projections into the Parquet scans and pick join strategies; Python runs inside tasks
only where Spark has no built-in function (Unicode NFKC normalisation).
"""

__version__ = "0.1.0"
