"""Joins between a large, possibly skewed table and a lookup table with one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join that lets Spark apply skew-join optimization to hot keys in ``df``.

    Adaptive query execution broadcasts ``lookup_df`` if it is small, and otherwise splits skewed partitions across
    tasks. Splitting requires both sides to come directly from a shuffle, which is not the case in a plain join when one
    side was just aggregated by the join keys. Null-safe keys hash differently from plain keys, so this join always
    shuffles both sides.

    String keys are preceded by their hash to speed up sorting; see :mod:`tillwise.operators.grouping`.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(key_aliases[key])) for key in keys]
    if string_keys := [
        key
        for key in keys
        if (key, "string") in df.dtypes and (key, "string") in lookup_df.dtypes
    ]:
        conditions.insert(
            0,
            xxhash64(*string_keys)
            == xxhash64(*[key_aliases[key] for key in string_keys]),
        )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )
