"""Built-in jobs and reports over a directory of input tables.

Each takes ``(spark, folder)`` and returns a DataFrame. ``folder`` contains a ``<table>.parquet``
for each input in ``hyetal.sources.inputs``. Jobs that write data also take ``root``, the warehouse
path; by default they create a new warehouse under ``spark.checkpoint.dir``.

``sql/`` contains independent DuckDB reference implementations of most queries, used by the tests.
"""
