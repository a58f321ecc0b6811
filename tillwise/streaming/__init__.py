"""Structured Streaming jobs that incrementally update warehouse tables.

Events can arrive days late and must still be counted, so no job sets a watermark. Without one, Spark's state store
never evicts state, so it holds only the hourly aggregates. All other state is stored in partitioned tables. Those that
grow with the business are merge-on-read: each micro-batch appends its changes, which are merged at query time.

Each job provides a function that returns a configured ``DataStreamWriter``, which can be started with any trigger, and
a ``(spark, data_dir)`` entry point that processes all available data and returns the output table.
"""
