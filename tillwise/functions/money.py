"""Monetary amounts represented as whole cents.

Whole numbers sum exactly, so totals are independent of partitioning and equal revenues compare equal. Cents are stored
as doubles, which are exact up to 90 trillion currency units, round instead of overflowing beyond that, and are much
cheaper than wide decimals. Columns in cents have the ``_cents`` suffix, and :func:`convert_cents_to_currency` converts
them as the final step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

_CENTS_SUFFIX = "_cents"


def price_cents(price_column: str = "sale_price") -> Column:
    """Convert a unit price with at most two decimal places to cents."""
    return expr(f"rint({price_column} * 100)")


def line_cents() -> Column:
    """Return the line total (unit price times quantity) in cents, or null if either input is null."""
    return price_cents() * col("quantity")


def returned_cents() -> Column:
    """Compute the value of a return event in cents, ignoring the sign of its quantity."""
    return price_cents() * F.abs("quantity")


def convert_cents_to_currency(df: DataFrame) -> DataFrame:
    """Replace each ``<name>_cents`` column with a ``<name>`` column in currency units."""
    conversion_exprs = {
        name: f"{name} / 100 as {name[: -len(_CENTS_SUFFIX)]}"
        for name in df.columns
        if name.endswith(_CENTS_SUFFIX)
    }
    return df.selectExpr(*[conversion_exprs.get(name, name) for name in df.columns])
