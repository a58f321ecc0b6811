"""Product-to-category lookup for a catalogue that may contain duplicate product ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.grouping import aggregate_by
from tillwise.operators.joins import lookup_join


def product_categories(products: DataFrame) -> DataFrame:
    """Return one row per product id with the minimum non-null category among its catalogue rows."""
    return aggregate_by(products, ["product_id"], F.min("category").alias("category"))


def with_category(
    df: DataFrame, products: DataFrame, keep_unknown: bool = True
) -> DataFrame:
    """Add ``category`` without join fan-out.

    Rows with a null or unknown product id get a null category, or are dropped if ``keep_unknown`` is false.
    Where possible, aggregate the events by product first so that the join shuffles fewer rows.
    """
    return lookup_join(
        df,
        product_categories(products),
        ["product_id"],
        "left" if keep_unknown else "inner",
    )
