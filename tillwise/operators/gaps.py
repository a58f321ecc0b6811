"""Gap filling for sparse series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, expr, lag, lead, lit, when

# Fill gaps in chunks of this length, so that an outlier timestamp cannot create an array with millions of elements.
_STEPS_PER_CHUNK = 10_000


def fill_gaps(
    df: DataFrame, keys: Sequence[str], step_col: str, first: int | None, last: int
) -> DataFrame:
    """Fill each series with a row for every integer ``step_col`` value up to ``last``, zero-filling the measures.

    ``df`` must be unique on keys and step. Each series starts at ``first``, or at its own first row if that is None.
    ``is_filled`` marks the added rows. Each row generates the gap that follows it, so only the input rows are shuffled.
    """
    window = Window.partitionBy(*keys).orderBy(step_col)
    current_step = col(step_col)
    start = (
        current_step
        if first is None
        else when(lag(step_col).over(window).isNull(), first).otherwise(current_step)
    )
    end = coalesce(lead(step_col).over(window) - 1, lit(last))
    spans = df.withColumns({"_start": start, "_end": end})
    chunks = spans.withColumn(
        "_start", expr(f"explode(sequence(_start, _end, {_STEPS_PER_CHUNK}))")
    )
    dense = chunks.withColumn(
        "_step",
        expr(
            f"explode(sequence(_start, least(_start + {_STEPS_PER_CHUNK - 1}, _end)))"
        ),
    )

    is_filled = col("_step") != current_step
    measure_cols = [name for name in df.columns if name not in (*keys, step_col)]
    return dense.select(
        *keys,
        col("_step").alias(step_col),
        *[when(is_filled, 0).otherwise(col(name)).alias(name) for name in measure_cols],
        is_filled.alias("is_filled"),
    )
