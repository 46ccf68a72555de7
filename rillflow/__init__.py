"""rillflow: keyed sensor and event-stream analytics on Apache Spark.

Every operator is a function from DataFrame to DataFrame. Time and arrival
order are explicit columns (``seq`` is the ingest broker's arrival sequence),
so a table run and a stream run over the same rows give the same answer.

Subpackages:

* ``sources``   -- declared schemas and readers for the raw feeds.
* ``functions`` -- column-level helpers: line splitting, tokens, windows.
* ``operators`` -- the reusable operators: validation, prefix scans,
  watermarks and lateness, rolling aggregates, control streams, timers.
* ``plans``     -- the jobs: each takes ``(spark, data_dir)``, reads the feeds,
  runs operators, writes any side tables and returns its main result.
* ``streaming`` -- Structured Streaming forms of the jobs, exactly once across
  restarts, with per-batch state carried in the shared checkpoint folder.
"""

__version__ = "0.3.0"
