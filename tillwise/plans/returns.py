"""Product return metrics: volume per category and lag from purchase to return."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, when

from tillwise.functions.measures import is_event_type, sum_or_zero, sum_columns
from tillwise.functions.money import convert_cents_to_currency, returned_cents
from tillwise.functions.utc import seconds_between
from tillwise.operators.asof import asof_join
from tillwise.operators.grouping import aggregate_by
from tillwise.plans.categories import with_category
from tillwise.schemas import PURCHASE, RETURN
from tillwise.sources.inputs import read_events, read_products
from tillwise.sources.scratch import materialize_with_metrics


def aggregate_returns_by_category(events: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate returns per category, including those with no matching purchase.

    The return rate is return events per unit sold and may exceed 1.
    """
    is_return = is_event_type(RETURN)
    product_totals = (
        events.where(is_event_type(PURCHASE, RETURN))
        .groupBy("product_id")
        .agg(
            sum_or_zero("quantity", ~is_return).alias("units_sold"),
            count_if(is_return).alias("return_events"),
            sum_or_zero(F.abs("quantity"), is_return).alias("units_returned"),
            sum_or_zero(returned_cents(), is_return).alias("returned_value_cents"),
        )
    )
    category_totals = (
        with_category(product_totals, products)
        .groupBy("category")
        .agg(*sum_columns(*product_totals.columns[1:]))
    )
    return_rate = expr("if(units_sold > 0, return_events / units_sold, null)")
    return convert_cents_to_currency(category_totals).withColumn(
        "return_rate", return_rate
    )


def returns_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report returned units, returned value and return rate per category."""
    return aggregate_returns_by_category(
        read_events(spark, data_dir), read_products(spark, data_dir)
    )


def match_returns(events: DataFrame) -> DataFrame:
    """Match each distinct return to the user's latest purchase of the product at or before the return, if any."""
    join_keys = ["user_id", "product_id"]
    # Deduplicate in one pass: keep each return once and, among purchases with the same timestamp, the smallest id.
    return_id = when(is_event_type(RETURN), col("event_id"))
    purchases_and_returns = events.where(is_event_type(PURCHASE, RETURN)).withColumn(
        "return_id", return_id
    )
    deduplicated, metrics = materialize_with_metrics(
        aggregate_by(
            purchases_and_returns,
            [*join_keys, "event_timestamp", "return_id"],
            F.min("event_id").alias("event_id"),
        )
    )
    returns = deduplicated.where("return_id is not null").selectExpr(
        "event_id", *join_keys, "event_timestamp as returned_at"
    )
    purchases = deduplicated.where("return_id is null").selectExpr(
        *join_keys, "event_id as purchase_event_id", "event_timestamp as purchased_at"
    )
    matched = asof_join(
        returns,
        purchases,
        join_keys,
        "returned_at",
        "purchased_at",
        size=metrics["rows"],
    )
    return matched.withColumn(
        "lag_seconds", seconds_between("purchased_at", "returned_at")
    )


def return_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the time from purchase to return for each return event.

    Returns with no matching purchase are kept, with null purchase and lag columns.
    """
    return match_returns(read_events(spark, data_dir))
