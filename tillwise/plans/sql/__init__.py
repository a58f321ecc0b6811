"""DuckDB SQL reference implementations of the batch reports, which the tests compare with the Spark jobs.

The queries favour obvious correctness over performance. They expect the input tables as views and a UTC session.
"""
