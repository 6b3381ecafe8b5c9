"""Structured Streaming jobs.

Every ``start_*`` function takes a streaming DataFrame, a destination and a
:class:`~kerbflow.streaming.runner.StreamRun`. Functions that take ``(spark, data_dir)`` run a job over
a directory of input tables until all available data is processed, and return its output. The ``*_sql``
modules contain the equivalent DuckDB reference queries used by the tests.
"""
