"""Price drop detection and discount effectiveness reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lit, max_by, struct

from tillwise.functions.measures import (
    is_event_type,
    safe_divide,
    sum_or_zero,
    sum_columns,
)
from tillwise.functions.money import convert_cents_to_currency, line_cents, price_cents
from tillwise.functions.utc import utc_date
from tillwise.operators.grouping import aggregate_by, window_by
from tillwise.operators.joins import lookup_join
from tillwise.plans.categories import with_category
from tillwise.plans.funnels import product_visits
from tillwise.plans.kpis import discounted_share
from tillwise.schemas import PURCHASE
from tillwise.sources.inputs import read_events, read_list_prices, read_products
from tillwise.sources.scratch import materialize


def find_price_drops(events: DataFrame) -> DataFrame:
    """Return the days on which a product's lowest purchase price was below that of its previous day with sales."""
    product_window = window_by("product_id").orderBy("sale_date")
    return (
        events.where(is_event_type(PURCHASE))
        .dropna(subset=["product_id", "sale_price"])
        .groupBy("product_id", utc_date().alias("sale_date"))
        .agg(
            F.min("sale_price").alias("low_price"),
            F.expr("min(sale_price) filter (where on_sale) as discounted_low"),
        )
        .withColumn("previous_date", lag("sale_date").over(product_window))
        .withColumn("previous_price", lag("low_price").over(product_window))
        .where("low_price < previous_price")
        .withColumn(
            "drop_ratio",
            F.expr("try_divide(previous_price - low_price, previous_price)"),
        )
        .withColumn("on_sale", F.expr("discounted_low <=> low_price"))
        .drop("discounted_low")
    )


def price_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the days on which a product sold for less than on its previous day with sales.

    ``on_sale`` indicates whether the lower price was a declared discount or an unannounced price cut.
    """
    return find_price_drops(read_events(spark, data_dir))


def split_discounted_sales(events: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate total and discounted units and revenue by category, and add a grand total row."""
    is_discounted = col("on_sale")
    agg_exprs = {
        "units_sold": sum_or_zero("quantity"),
        "discounted_units": sum_or_zero("quantity", is_discounted),
        "total_revenue_cents": sum_or_zero(line_cents()),
        "discounted_revenue_cents": sum_or_zero(line_cents(), is_discounted),
    }
    purchases = events.where(is_event_type(PURCHASE))
    product_totals = purchases.groupBy("product_id").agg(
        *[expr.alias(name) for name, expr in agg_exprs.items()]
    )
    sum_exprs = [sum_or_zero(name).alias(name) for name in agg_exprs]
    category_totals = (
        with_category(product_totals, products).groupBy("category").agg(*sum_exprs)
    )
    # Unlike a rollup, this produces a total row even with no purchases. Both union branches reuse the same shuffle.
    grand_total = category_totals.agg(*sum_exprs).withColumn("is_total", lit(True))
    all_totals = category_totals.withColumn("is_total", lit(False)).unionByName(
        grand_total, allowMissingColumns=True
    )
    return convert_cents_to_currency(all_totals).select(
        "is_total",
        "category",
        "units_sold",
        "discounted_units",
        discounted_share(),
        "total_revenue",
        "discounted_revenue",
    )


def discount_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of sales made at a discount, per category and overall."""
    return split_discounted_sales(
        read_events(spark, data_dir), read_products(spark, data_dir)
    )


def compare_discount_conversion(events: DataFrame, products: DataFrame) -> DataFrame:
    """Compute cart and purchase rates per category, split by whether the session viewed the product at a discount."""
    segments = {"discounted": "saw_discount", "regular": "not saw_discount"}
    funnel_steps = {"offers": "viewed", "carts": "carted", "purchases": "purchased"}
    count_exprs = {
        f"{segment}_{step}": f"count_if({segments[segment]} and {funnel_steps[step]})"
        for segment in segments
        for step in funnel_steps
    }
    visits_with_view = product_visits(events).where("viewed")
    product_counts = visits_with_view.groupBy("product_id").agg(
        *[F.expr(expr).alias(name) for name, expr in count_exprs.items()]
    )
    return (
        with_category(product_counts, products)
        .groupBy("category")
        .agg(*sum_columns(*count_exprs))
        .selectExpr(
            "category",
            "discounted_offers",
            "regular_offers",
            "try_divide(discounted_carts, discounted_offers) as discounted_cart_rate",
            "try_divide(regular_carts, regular_offers) as regular_cart_rate",
            "try_divide(discounted_purchases, discounted_offers) as discounted_purchase_rate",
            "try_divide(regular_purchases, regular_offers) as regular_purchase_rate",
        )
        .withColumn(
            "purchase_lift",
            safe_divide("discounted_purchase_rate", "regular_purchase_rate"),
        )
    )


def discount_conversion_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare add-to-cart and purchase rates with and without a discount, per category.

    ``purchase_lift`` is the discounted purchase rate divided by the regular one; above 1, discounts convert better.
    """
    return compare_discount_conversion(
        read_events(spark, data_dir), read_products(spark, data_dir)
    )


def _lookup_daily_list_prices(
    product_days: DataFrame, list_prices: DataFrame
) -> DataFrame:
    """Look up the list price in cents (``listed``) for each product and day, dropping non-positive results.

    If several validity ranges cover a day, the one with the latest ``valid_from`` is used.
    """
    effective_prices = product_days.join(list_prices, "product_id").where(
        "day between valid_from and coalesce(valid_to, day)"
    )
    latest_price = max_by(
        price_cents("list_price"), struct("valid_from", "price_id")
    ).alias("listed")
    return aggregate_by(effective_prices, ["product_id", "day"], latest_price).where(
        "listed > 0"
    )


def bucket_by_discount(
    events: DataFrame,
    products: DataFrame,
    list_prices: DataFrame,
    bucket_width_pct: int = 10,
) -> DataFrame:
    """Aggregate priced purchases by category and discount bucket, with the ``markdown`` from that day's list price.

    ``percent_off`` is the bucket's lower bound, and bucket 0 also includes prices at or above the list price. It is
    null if the product had no positive list price on that day.
    """
    sales = materialize(
        events.where(is_event_type(PURCHASE))
        .dropna(subset=["sale_price", "quantity"])
        .groupBy("product_id", utc_date().alias("day"), price_cents().alias("paid"))
        .agg(count("*").alias("purchases"), F.sum("quantity").alias("units_sold"))
    )
    daily_list_prices = _lookup_daily_list_prices(
        sales.select("product_id", "day").distinct(), list_prices
    )
    bucket_index = (
        f"floor(100 * (listed - least(paid, listed)) / ({bucket_width_pct} * listed))"
    )
    return convert_cents_to_currency(
        with_category(
            lookup_join(sales, daily_list_prices, ["product_id", "day"], "left"),
            products,
        )
        .groupBy(
            "category", F.expr(f"{bucket_width_pct} * {bucket_index} as percent_off")
        )
        .agg(
            *sum_columns("purchases", "units_sold"),
            F.expr("sum(paid * units_sold) as total_revenue_cents"),
            F.expr("sum((listed - paid) * units_sold) as markdown_cents"),
        )
    )


def discount_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each category's sales by percentage off the list price, with the resulting markdown cost."""
    list_prices = read_list_prices(spark, data_dir)
    return bucket_by_discount(
        read_events(spark, data_dir), read_products(spark, data_dir), list_prices
    )
