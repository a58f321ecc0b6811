"""Predicates, aggregate expressions and rates over event rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    expr,
    lit,
    struct,
    try_divide,
    when,
)

from tillwise.schemas import CART_ADD, FAILED_ADD, PURCHASE, RETURN, REVIEW, VIEW

# Maps each report column name to the event type it counts.
COUNTED_TYPES = {
    "views": VIEW,
    "cart_adds": CART_ADD,
    "failed_adds": FAILED_ADD,
    "purchases": PURCHASE,
    "reviews": REVIEW,
    "returns": RETURN,
}


def is_event_type(*event_types: str) -> Column:
    """Return whether ``event_type`` exactly matches any of the given types."""
    return col("event_type").isin(*event_types)


def type_counts() -> list[Column]:
    """Return a count aggregate for each known event type."""
    return [
        expr(f"count_if(event_type = '{event_type}') as {name}")
        for name, event_type in COUNTED_TYPES.items()
    ]


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return [expr(f"sum({name}) as {name}") for name in columns]


def sum_or_zero(value: Column | str, where: Column | None = None) -> Column:
    """Sum the non-null values in rows matching ``where``, returning 0 if there are none."""
    if where is not None:
        value = when(where, col(value) if isinstance(value, str) else value)
    return coalesce(F.sum(value), lit(0))


def count_distinct_sessions(where: Column) -> Column:
    """Count the distinct non-null session IDs in rows matching ``where``."""
    return count_distinct(when(where, col("session_id")))


def first_event(*columns: str, where: Column | None = None) -> Column:
    """Aggregate to the earliest event matching ``where``, as a struct of its timestamp, ID and ``columns``.

    Timestamp ties are broken by the smallest event ID.
    """
    event = struct("event_timestamp", "event_id", *columns)
    return F.min(event if where is None else when(where, event))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null if the denominator is 0 or either operand is null."""
    return try_divide(numerator, denominator)
