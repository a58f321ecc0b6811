"""Exact ranks by several measures at once, without sorting a table or a group in one task."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
)

from tillwise.operators.ordered import build_ordered_rows
from tillwise.sources.scratch import materialize_with_metrics


class Ranking(NamedTuple):
    """A ranking by the numeric column ``by``, optionally partitioned by ``within`` (nulls form their own group)."""

    by: str
    within: str | None = None


def _build_ranking_entry(index: int, ranking: Ranking) -> Column:
    """Build a row's entry for one ranking, as a struct with the same schema for all rankings."""
    group = lit(None) if ranking.within is None else col(ranking.within)
    value = col(ranking.by).cast("double")
    return struct(
        lit(index).alias("_ranking"),
        group.cast("string").alias("_group"),
        value.alias("_value"),
    )


def with_ranks(df: DataFrame, rankings: Mapping[str, Ranking]) -> DataFrame:
    """Add two counts per ranking: ``<name>_smaller`` (rows with a smaller value) and ``<name>_rows`` (group size).

    Nulls tie with each other and rank below every number. Each row is exploded into one entry per ranking and then
    regrouped, which takes two shuffles regardless of the number of rankings.
    """
    with_ids, metrics = materialize_with_metrics(
        df.withColumn("_row", monotonically_increasing_id())
    )
    entries = [
        _build_ranking_entry(index, ranking)
        for index, ranking in enumerate(rankings.values())
    ]
    exploded = with_ids.select("*", inline(array(*entries)))
    ordered_rows = build_ordered_rows(
        exploded,
        ["_ranking", "_group"],
        ["_value"],
        size=metrics["rows"] * len(rankings),
    )
    count_exprs = [
        expr(f"max({count_col}) filter (where _ranking = {index}) as {name}_{suffix}")
        for index, name in enumerate(rankings)
        for count_col, suffix in (("smaller_rows", "smaller"), ("key_rows", "rows"))
    ]
    return (
        ordered_rows.ranked("_row")
        .rows.groupBy(*with_ids.columns)
        .agg(*count_exprs)
        .drop("_row")
    )


def percent_rank(name: str) -> Column:
    """Return the fraction of other rows with a smaller value in the named ranking, or 0 for a single-row group."""
    return expr(f"{name}_smaller / greatest({name}_rows - 1, 1)")
