"""DataFrame helpers for adding result columns while preserving input columns and avoiding unnecessary text shuffles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

# Session config key: lookup tables up to this size are broadcast; for larger ones Spark shuffles both join sides.
BROADCAST_BYTES_SETTING = "spark.tillwise.llm.maxBroadcastBytes"
_DEFAULT_BROADCAST_BYTES = str(32 * 2**20)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once per row and expand its fields into top-level columns."""
    temp_name = unique_column_name(df, "_results")
    df = df.withColumn(temp_name, struct_col)
    return df.withColumns(
        {field: col(temp_name)[field] for field in df.schema[temp_name].dataType.names}
    ).drop(temp_name)


def broadcast_if_small(df: DataFrame, row_count: int, row_bytes: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` fixed-width rows fit the size limit; otherwise let Spark plan the join."""
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, _DEFAULT_BROADCAST_BYTES)
    )
    return broadcast(df) if row_count * row_bytes <= max_bytes else df
