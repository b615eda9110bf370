"""millrace: batch and streaming analytics over landed log, order and file data on Spark.

The library loads raw text lines (traffic logs, access logs, order amounts, mixed
sales/product folders) and whole small files into typed DataFrames, then counts,
totals, ranks, joins, routes and compacts them with Spark's own operators.

Layout:

* ``millrace.functions`` - column expressions (trimming, strict number checks,
  string hashing, prefix routing).
* ``millrace.sources`` - readers and the per-table parsing rules.
* ``millrace.operators`` - reusable ``DataFrame -> DataFrame`` building blocks.
* ``millrace.sinks`` - report, keyed, sharded and archive writers.
* ``millrace.plans`` - ready-made queries over a folder of landed tables.
* ``millrace.streaming`` - Structured Streaming versions of the jobs.
* ``millrace.cli`` - the command-line jobs with exit statuses 0, 1 and 2.
"""

__version__ = "0.1.0"
