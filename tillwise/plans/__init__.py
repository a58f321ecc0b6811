"""Batch reports and the jobs that keep report tables up to date.

Each report consists of a DataFrame transformation and a ``(spark, data_dir)`` entry point that calls it with the
input tables. Entry points that write a table also take ``warehouse_dir``.
"""
