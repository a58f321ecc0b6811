"""Sales, price, conversion and discount KPIs per product, and their roll-up by category and week."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, isnotnull

from tillwise.functions.measures import (
    COUNTED_TYPES,
    count_distinct_sessions,
    is_event_type,
    sum_or_zero,
    sum_columns,
    type_counts,
)
from tillwise.functions.money import convert_cents_to_currency, line_cents, price_cents
from tillwise.functions.utc import utc_week
from tillwise.operators.joins import lookup_join
from tillwise.plans.categories import with_category
from tillwise.schemas import PURCHASE, VIEW
from tillwise.sources.inputs import read_events, read_products
from tillwise.sources.warehouse import Warehouse, overwrite_and_read


def sales_aggregates() -> list[Column]:
    """Return the aggregate expressions that all KPIs derive from. Spark prunes any that a report does not use."""
    is_purchase = is_event_type(PURCHASE)
    return [
        *type_counts(),
        count_distinct_sessions(is_purchase).alias("orders"),
        sum_or_zero(line_cents(), is_purchase).alias("total_revenue_cents"),
        sum_or_zero("quantity", is_purchase).alias("units_sold"),
        sum_or_zero("quantity", is_purchase & col("on_sale")).alias("discounted_units"),
        sum_or_zero(price_cents(), is_purchase).alias("price_sum_cents"),
        count_if(is_purchase & isnotnull("sale_price")).alias("priced_purchases"),
    ]


def conversion_rate() -> Column:
    """Return orders per view, or null (not 0) if there are no purchases or no views."""
    return expr(
        "if(purchases > 0, try_divide(orders, views), null) as view_to_sale_conversion_rate"
    )


def average_selling_price() -> Column:
    """Return the mean price of purchase rows, not weighted by quantity."""
    return expr(
        "try_divide(price_sum_cents, 100 * priced_purchases) as average_selling_price"
    )


def discounted_share() -> Column:
    """Return the share of units sold at a discount."""
    return expr(
        "try_divide(discounted_units, units_sold) as discount_effectiveness_ratio"
    )


def compute_kpis(
    events: DataFrame, products: DataFrame, counts: Sequence[str] = ("returns",)
) -> DataFrame:
    """Compute lifetime KPIs for every catalogue row, including unsold products.

    Rows with a duplicate product ID each get that product's full totals. ``counts`` lists additional event counts to
    compute in the same pass. If it includes ``returns``, the result has everything the health score needs.
    """
    relevant_events = events.where(
        is_event_type(VIEW, PURCHASE, *[COUNTED_TYPES[name] for name in counts])
    )
    product_metrics = relevant_events.groupBy("product_id").agg(*sales_aggregates())
    return convert_cents_to_currency(
        lookup_join(products, product_metrics, ["product_id"], "left")
        .fillna(0, ["total_revenue_cents", "units_sold", *counts])
        .select(
            "product_id",
            "product_name",
            "category",
            "total_revenue_cents",
            "units_sold",
            average_selling_price(),
            expr("avg_rating as average_customer_rating"),
            conversion_rate(),
            discounted_share(),
            *counts,
        )
    )


def product_kpis(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Recompute, store and return the lifetime KPIs of each catalogue product.

    Conversion is purchasing sessions per view. Discount effectiveness is the share of units sold at a discount.
    """
    kpis = compute_kpis(read_events(spark, data_dir), read_products(spark, data_dir))
    return overwrite_and_read(
        Warehouse(spark, warehouse_dir).table("product_kpis"), kpis
    ).drop("returns")


def roll_up_kpis(events: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate the KPIs of catalogue products by category and week. An order counts once per product it contains."""
    relevant_events = events.where(is_event_type(VIEW, PURCHASE))
    weekly = relevant_events.groupBy("product_id", utc_week().alias("week_start")).agg(
        *sales_aggregates()
    )
    return convert_cents_to_currency(
        with_category(weekly, products, keep_unknown=False)
        .groupBy("category", "week_start")
        .agg(
            expr("count_if(purchases > 0) as products_sold"),
            *sum_columns(*weekly.columns[2:]),
        )
        .select(
            "category",
            "week_start",
            "views",
            "products_sold",
            expr("orders as product_orders"),
            "units_sold",
            "total_revenue_cents",
            average_selling_price(),
            conversion_rate(),
        )
    )


def kpis_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly views, orders, revenue, prices and conversion per category.

    Events for products that are not in the catalogue are excluded.
    """
    return roll_up_kpis(read_events(spark, data_dir), read_products(spark, data_dir))
