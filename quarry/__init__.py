"""quarry: analytics jobs over logs, text, records, graphs and streams, written on Spark.

Every job is a function from DataFrames (or a table folder) to a DataFrame. The work runs
as Spark SQL plans: built-in column functions, joins, aggregations, windows and, for
streams, Structured Streaming with checkpointed state.

Sub-packages:

- ``quarry.sources``: readers and parsers for raw inputs, and the sinks that write results.
- ``quarry.functions``: column expressions (strict number parsing, text rules, time parsing).
- ``quarry.operators``: reusable operators (top-k, ordered scans, graph algorithms,
  set-similarity join, as-of join, sentiment scoring, smoothing).
- ``quarry.plans``: the named jobs, each taking ``(spark, root)`` where ``root`` is the
  folder that holds one Parquet file per input table.
- ``quarry.streaming``: the streaming jobs.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
