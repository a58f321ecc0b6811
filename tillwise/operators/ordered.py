"""Skew-resistant running aggregates and ranks.

A plain window sends all rows of a key to one task. This module first splits skewed keys into slices, runs the window
within each slice, and merges in the other slices' contributions from a summary with one row per slice. Results are
exact regardless of the slice boundaries, and when no key is skewed the plan is a plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    last,
    least,
    lit,
    max_by,
    min_by,
    rank,
    struct,
    when,
)

from tillwise.functions.evaluation import prevent_inlining
from tillwise.operators.grouping import aggregate_by, window_by
from tillwise.operators.joins import lookup_join
from tillwise.operators.slices import (
    IS_BOUNDARY,
    SLICE,
    is_boundary_slice,
    slice_skewed_keys,
)
from tillwise.sources.scratch import materialize_with_metrics

_DUMMY_KEY = "_only_key"
_PRECEDING_ROWS_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


class RunningAggregate(NamedTuple):
    """An aggregate that can be computed per slice and merged. It ignores nulls, and is null if there are no values."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    takes_nearest: bool = False


def total(value: Column) -> RunningAggregate:
    """Return a running sum of ``value``."""
    return RunningAggregate(
        value, F.sum, lambda partial, carry: coalesce(partial + carry, partial, carry)
    )


def lowest(value: Column) -> RunningAggregate:
    """Return a running minimum of ``value``."""
    return RunningAggregate(value, F.min, least)


def nearest_non_null(value: Column) -> RunningAggregate:
    """Return a running aggregate that selects the nearest non-null ``value``."""
    return RunningAggregate(
        value,
        lambda values: last(values, ignorenulls=True),
        coalesce,
        takes_nearest=True,
    )


@dataclass(frozen=True)
class OrderedRows:
    """Rows in ascending order within each key. Create instances with :func:`build_ordered_rows`."""

    _sliced: DataFrame
    _keys: Sequence[str]
    _order: Sequence[str]
    _has_cuts: bool

    @property
    def rows(self) -> DataFrame:
        return self._sliced.drop(SLICE, IS_BOUNDARY, _DUMMY_KEY)

    def before(self, **aggregates: RunningAggregate) -> OrderedRows:
        """Add columns that aggregate the preceding rows of the same key. Ties are ordered arbitrarily."""
        return self._fold(aggregates, asc, max_by)

    def after(self, **aggregates: RunningAggregate) -> OrderedRows:
        """Add columns that aggregate the following rows of the same key. Ties are ordered arbitrarily."""
        return self._fold(aggregates, desc, min_by)

    def ranked(self, row_id_col: str) -> OrderedRows:
        """Add ``smaller_rows``, the count of strictly preceding rows in the key, and ``key_rows``, the key's row count.

        Any number of rows may tie: rows on a slice boundary are distributed across tasks by ``row_id_col``.
        """
        window = window_by(
            *self._keys, SLICE, when(is_boundary_slice(), col(row_id_col))
        ).orderBy(*self._order)
        local_ranks = self._sliced.withColumns(
            {
                "smaller_rows": (rank().over(window) - 1).cast("bigint"),
                "key_rows": count("*").over(window.rowsBetween(*_UNBOUNDED_FRAME)),
            }
        )
        summary_window = Window.partitionBy(*self._keys).orderBy(SLICE)
        return self._across_slices(
            local_ranks,
            summaries={"_rows": count("*")},
            carried={
                "_earlier": F.sum("_rows").over(
                    summary_window.rowsBetween(*_PRECEDING_ROWS_FRAME)
                ),
                "_all": F.sum("_rows").over(
                    summary_window.rowsBetween(*_UNBOUNDED_FRAME)
                ),
            },
            combined={
                "smaller_rows": expr("smaller_rows + coalesce(_earlier, 0)"),
                "key_rows": coalesce("_all", "key_rows"),
            },
        )

    def _fold(
        self,
        aggregates: dict[str, RunningAggregate],
        direction: Callable,
        last_by: Callable,
    ) -> OrderedRows:
        def summarize_slice(agg: RunningAggregate) -> Column:
            if agg.takes_nearest:
                return last_by(
                    agg.value, when(agg.value.isNotNull(), struct(*self._order))
                )
            return agg.aggregate(agg.value)

        window = (
            window_by(*self._keys, SLICE)
            .orderBy(*map(direction, self._order))
            .rowsBetween(*_PRECEDING_ROWS_FRAME)
        )
        summary_window = (
            Window.partitionBy(*self._keys)
            .orderBy(direction(SLICE))
            .rowsBetween(*_PRECEDING_ROWS_FRAME)
        )
        carry_aggregates = {f"_far_{name}": agg for name, agg in aggregates.items()}
        return self._across_slices(
            self._sliced.withColumns(
                {
                    name: agg.aggregate(agg.value).over(window)
                    for name, agg in aggregates.items()
                }
            ),
            summaries={
                name: summarize_slice(agg) for name, agg in carry_aggregates.items()
            },
            carried={
                name: agg.aggregate(col(name)).over(summary_window)
                for name, agg in carry_aggregates.items()
            },
            combined={
                name: agg.combine(col(name), col(f"_far_{name}"))
                for name, agg in aggregates.items()
            },
        )

    def _across_slices(
        self,
        df: DataFrame,
        summaries: dict[str, Column],
        carried: dict[str, Column],
        combined: dict[str, Column],
    ) -> OrderedRows:
        """Summarize each slice, accumulate the summaries across slices, and merge them into the per-slice results."""
        if self._has_cuts:
            slice_keys = [*self._keys, SLICE]
            aggregates = [
                aggregate.alias(name) for name, aggregate in summaries.items()
            ]
            slice_stats = aggregate_by(
                self._sliced.where(IS_BOUNDARY), slice_keys, *aggregates
            ).withColumns(carried)
            # Safe to broadcast: at most three slices per boundary, and boundaries scale with cluster size, not data size.
            df = lookup_join(
                df, broadcast(slice_stats), slice_keys, "left"
            ).withColumns(combined)
        return replace(self, _sliced=df.drop(*summaries, *carried))


def build_ordered_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    size: int | None = None,
) -> OrderedRows:
    """Prepare ``df`` for running aggregates. ``keys`` may be empty, and nulls sort first.

    The input is read several times, so it is materialized. If it is cheap to re-read, pass its approximate row count
    as ``size`` to skip materialization.

    Running aggregates cannot split tied rows across slices, so ``order_by`` should end in a tie-breaker.
    """
    if size is None:
        df, metrics = materialize_with_metrics(df)
        size = metrics["rows"]
    if not keys:
        df = df.withColumn(_DUMMY_KEY, prevent_inlining(lit(0)))
        keys = [_DUMMY_KEY]
    sliced = slice_skewed_keys(df, keys, order_by, size)
    if sliced is None:
        return OrderedRows(
            df.withColumn(SLICE, lit(0)), keys, order_by, _has_cuts=False
        )
    return OrderedRows(sliced, keys, order_by, _has_cuts=True)
