"""Exact quantiles of groups that are too large to sort or to hold in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, percentile_approx

from tillwise.operators.joins import lookup_join
from tillwise.operators.ordered import build_ordered_rows, total
from tillwise.sources.scratch import materialize

_SKETCH_ACCURACY = 2_000
_BRACKET_MARGIN = 2 / _SKETCH_ACCURACY


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Sequence[int],
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute exact nearest-rank percentiles, returning one row per group with a ``p<percent>`` column for each.

    The first pass uses a sketch to find narrow bounds around each target rank, and computes the extra aggregates in
    ``also``. The second pass builds a histogram with one bucket per distinct value within the bounds and one per range
    outside them. Percentiles are read from this small histogram, so the input rows are never shuffled. Rows with a null
    value are ignored.
    """
    df = df.withColumn("_value", col(value_col)).where("_value is not null")
    fractions = [
        min(max(percent / 100 + sign * _BRACKET_MARGIN, 0.0), 1.0)
        for percent in percents
        for sign in (-1, 1)
    ]
    bounds = percentile_approx("_value", fractions, _SKETCH_ACCURACY).alias("_edges")
    group_stats = materialize(
        df.groupBy(*keys).agg(bounds, count("*").alias("_size"), *also)
    )

    brackets = [
        (f"_edges[{2 * index}]", f"_edges[{2 * index + 1}]")
        for index in range(len(percents))
    ]
    in_bracket_expr = " or ".join(
        f"_value between {low} and {high}" for low, high in brackets
    )
    bucket_expr = " + ".join(f"int(_value > {high})" for _, high in brackets)
    histogram = (
        lookup_join(df.select(*keys, "_value"), group_stats, keys)
        .groupBy(
            *keys,
            "_size",
            expr(f"if({in_bracket_expr}, _value, null) as _exact"),
            expr(f"{bucket_expr} as _lump"),
        )
        .agg(F.max("_value").alias("_value"), count("*").alias("_rows"))
    )
    cumulative_counts = (
        build_ordered_rows(histogram, keys, ["_value"])
        .before(_below=total(col("_rows")))
        .rows
    )
    scaled_rank = "100 * (coalesce(_below, 0) + _rows)"
    percentiles = cumulative_counts.groupBy(*keys).agg(
        *[
            expr(
                f"min(_value) filter (where {scaled_rank} >= {percent} * _size) as p{percent}"
            )
            for percent in percents
        ]
    )
    return lookup_join(group_stats.drop("_edges", "_size"), percentiles, keys)
