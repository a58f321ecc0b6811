"""Helpers for sort-based aggregations and windows over string keys.

Spark's sort is fast when the first eight bytes of the first key distinguish rows. Ids such as ``session-...`` share a
prefix, so these helpers prepend a hash of the keys. The keys themselves still determine the groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import xxhash64


def aggregate_by(df: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Group by ``keys`` and aggregate. Use when string, struct or sketch buffers rule out hash aggregation."""
    return (
        df.groupBy(xxhash64(*keys).alias("_hash"), *keys).agg(*aggregates).drop("_hash")
    )


def window_by(*keys: Column | str) -> WindowSpec:
    """Return a window partitioned by ``keys``, with their hash as the leading partition column."""
    return Window.partitionBy(xxhash64(*keys), *keys)
