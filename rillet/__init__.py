"""rillet: stream-and-batch data jobs on Spark SQL and Structured Streaming.

The library is a set of functions from DataFrame to DataFrame (and a few
job runners for streams and sinks) that compose with ``df.transform``:

* ``rillet.functions`` - column expressions: tokenizers with exact split
  rules, CSV person lines, JSON events, application log lines, UTF-8 text.
* ``rillet.operators`` - relational, ordering, windowing, routing, layout,
  change-data and offset operators built from the DataFrame API.
* ``rillet.sources`` - table, text, JDBC, message-log and user source readers.
* ``rillet.streaming`` - Structured Streaming jobs: per-batch counts, keyed
  state, watermarked windows, incremental ingest, exactly-once sinks.
* ``rillet.plans`` - ready-made jobs of ``(spark, tables_dir)`` over the
  workload tables, each returning a DataFrame.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans", "session"]
