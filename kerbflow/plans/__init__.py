"""Batch jobs and reports.

Each module defines parameterized DataFrame transforms. Every transform has a ``(spark, data_dir)``
entry point that runs it on a directory of input tables with default settings. The matching
``*_sql`` module provides equivalent DuckDB reference queries for the tests.
"""
