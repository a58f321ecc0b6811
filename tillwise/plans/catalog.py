"""Reports comparing product catalogue attributes with observed user behaviour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    lit,
    when,
)

from tillwise.functions.measures import count_distinct_sessions, is_event_type
from tillwise.functions.money import convert_cents_to_currency
from tillwise.operators.joins import lookup_join
from tillwise.plans.kpis import sales_aggregates
from tillwise.schemas import CART_ADD, FAILED_ADD, PURCHASE, REVIEW
from tillwise.sources.inputs import read_events, read_products

# Performance tiers as inclusive (review count, rating) ranges. The first matching tier applies.
TIERS = {
    "bestseller": ((1000, 7500), (4.3, 4.9)),
    "bad_product": ((800, 4000), (2.5, 3.5)),
    "average": ((50, 800), (3.6, 4.6)),
    "new_or_niche": ((0, 50), (3.0, 4.9)),
}


def _aggregate_product_sales(events: DataFrame) -> DataFrame:
    return (
        events.where(is_event_type(PURCHASE))
        .groupBy("product_id")
        .agg(*sales_aggregates())
    )


def _classify_tier() -> Column:
    tier_cases = [
        when(
            col("review_count").between(*review_range)
            & col("avg_rating").between(*rating_range),
            tier,
        )
        for tier, (review_range, rating_range) in TIERS.items()
    ]
    return coalesce(*tier_cases, lit("unclassified"))


def label_tiers(events: DataFrame, products: DataFrame) -> DataFrame:
    """Return each catalogue row's tier and units sold, with the mean units sold for that tier."""
    labelled = lookup_join(
        products, _aggregate_product_sales(events), ["product_id"], "left"
    ).select(
        "product_id",
        "category",
        _classify_tier().alias("tier"),
        expr("coalesce(units_sold, 0) as units_sold"),
    )
    # A window would put each tier in a single task. There are only five tiers, so the means are safe to broadcast.
    tier_means = labelled.groupBy("tier").agg(
        avg("units_sold").alias("tier_mean_units")
    )
    return lookup_join(labelled, broadcast(tier_means), ["tier"])


def product_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products into tiers by review count and rating, and compare sales across tiers."""
    return label_tiers(read_events(spark, data_dir), read_products(spark, data_dir))


def compare_ratings(events: DataFrame, products: DataFrame) -> DataFrame:
    """Compare each reviewed catalogue row's rating with its submitted ratings. Only ratings of 1 to 5 count."""
    reviews = (
        events.where(is_event_type(REVIEW) & col("rating").between(1, 5))
        .groupBy("product_id")
        .agg(
            count("*").alias("reviews"),
            expr("count_if(rating <= 2) as low_reviews"),
            avg("rating").alias("event_rating"),
        )
    )
    return lookup_join(products, reviews, ["product_id"]).selectExpr(
        *reviews.columns,
        "avg_rating as catalog_rating",
        "event_rating - avg_rating as rating_gap",
    )


def review_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the gap between each product's mean submitted rating and its catalogue rating.

    ``low_reviews`` counts one- and two-star reviews. A negative ``rating_gap`` means the catalogue rating is higher.
    """
    return compare_ratings(read_events(spark, data_dir), read_products(spark, data_dir))


def count_cart_add_failures(events: DataFrame, products: DataFrame) -> DataFrame:
    """Count attempted and failed cart adds per product. A product is in stock if any of its catalogue rows is."""
    is_failure = is_event_type(FAILED_ADD)
    attempts = (
        events.where(is_event_type(CART_ADD, FAILED_ADD) & isnotnull("product_id"))
        .groupBy("product_id")
        .agg(
            count("*").alias("attempts"),
            count_if(is_failure).alias("failures"),
            (count_if(is_failure) / count("*")).alias("failure_rate"),
            count_distinct_sessions(is_failure).alias("failed_sessions"),
            F.max(when(is_failure, col("event_timestamp"))).alias("last_failure_at"),
        )
    )
    stock = products.groupBy("product_id").agg(bool_or("in_stock").alias("in_stock"))
    return attempts.join(stock, "product_id", "left")


def out_of_stock_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report add-to-cart failures per product.

    Recent failures of a product that is ``in_stock`` suggest that its stock flag is wrong.
    """
    return count_cart_add_failures(
        read_events(spark, data_dir), read_products(spark, data_dir)
    )


def find_id_conflicts(events: DataFrame, products: DataFrame) -> DataFrame:
    """Return duplicate product ids, how their catalogue rows differ, and the revenue that per-row reports overcount."""
    conflicts = (
        products.groupBy(*products.columns)
        .agg(count("*").alias("copies"))
        .groupBy("product_id")
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("distinct_rows"),
            count_distinct("category").alias("categories"),
            F.min("regular_price").alias("min_price"),
            F.max("regular_price").alias("max_price"),
        )
        .where("row_count > 1")
    )
    return convert_cents_to_currency(
        conflicts.join(
            _aggregate_product_sales(events).select(
                "product_id", "total_revenue_cents"
            ),
            "product_id",
            "left",
        )
        .fillna({"total_revenue_cents": 0})
        .withColumn(
            "overstated_revenue_cents", expr("(row_count - 1) * total_revenue_cents")
        )
    )


def catalog_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate product ids for catalogue cleanup.

    ``distinct_rows`` is 1 for exact duplicates. ``overstated_revenue`` is the overcount in a sum over the KPI table.
    """
    return find_id_conflicts(
        read_events(spark, data_dir), read_products(spark, data_dir)
    )
