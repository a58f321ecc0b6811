"""Approximate reports built on fixed-size sketches, for cases where an exact count would shuffle every id."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
    xxhash64,
)

from tillwise.functions.measures import is_event_type, safe_divide
from tillwise.functions.money import convert_cents_to_currency, line_cents
from tillwise.functions.utc import utc_date, utc_month, utc_week
from tillwise.operators.grouping import aggregate_by
from tillwise.schemas import PURCHASE, VIEW
from tillwise.sources.inputs import read_events

# HyperLogLog sizes as powers of two, for standard errors of about 0.6% and 1.2%. Small sets are counted exactly.
_USER_SKETCH_BITS = 15
_ORDER_SKETCH_BITS = 13

# Quantile rank error is at most 1/10,000 of the row count; frequent-item count error is about 1/5,000 of it.
_QUANTILE_ACCURACY = 10_000
_TRACKED_PRODUCTS = 10_000


def _id_sketch(column: str, bits: int) -> Column:
    """Aggregate non-null ids into an HLL sketch. Ids are hashed first because the sketch ignores empty strings."""
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), bits)


def estimate_conversion(events: DataFrame) -> DataFrame:
    """Compute exact views and estimated orders and conversion rate for every product with a purchase."""
    approx_orders = hll_sketch_estimate(_id_sketch("session_id", _ORDER_SKETCH_BITS))
    events = events.where("product_id is not null")
    # Count views separately so that most events stay in Spark's fast fixed-width aggregation.
    view_counts = (
        events.where(is_event_type(VIEW))
        .groupBy("product_id")
        .agg(count("*").alias("views"))
    )
    order_counts = aggregate_by(
        events.where(is_event_type(PURCHASE)),
        ["product_id"],
        approx_orders.alias("approx_orders"),
    )
    return order_counts.join(view_counts, "product_id", "left").select(
        "product_id",
        expr("coalesce(views, 0) as views"),
        "approx_orders",
        safe_divide("approx_orders", "views").alias("approx_conversion_rate"),
    )


def approx_product_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate orders and conversion rate per product, accurate to within a few percent."""
    return estimate_conversion(read_events(spark, data_dir))


def estimate_active_users(
    events: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct users over trailing calendar-day windows for each day with events by merging daily sketches."""
    daily_sketches = events.groupBy(utc_date().alias("day")).agg(
        count("*").alias("events"),
        _id_sketch("user_id", _USER_SKETCH_BITS).alias("users"),
    )
    estimates = [
        expr(
            f"hll_sketch_estimate(hll_union_agg(users, true) filter (where age < {days})) as users_{days}d"
        )
        for days in window_days
    ]
    return (
        daily_sketches.withColumn(
            "age", expr(f"explode(sequence(0, {max(window_days) - 1}))")
        )
        .groupBy(expr("date_add(day, age) as event_date"))
        .agg(expr("sum(events) filter (where age = 0) as events"), *estimates)
        .where("events is not null")
    )


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate 1-, 7- and 28-day active users, accurate to within a few percent."""
    return estimate_active_users(read_events(spark, data_dir))


def estimate_order_values(
    events: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate order value percentiles per month. An order is a session's priced purchases, dated by the earliest."""
    approx_quantiles = percentile_approx(
        "cents", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return convert_cents_to_currency(
        events.where(is_event_type(PURCHASE))
        .dropna(subset=["session_id", "sale_price", "quantity"])
        .groupBy("session_id")
        .agg(
            F.min("event_timestamp").alias("ordered_at"),
            F.sum(line_cents()).alias("cents"),
        )
        .groupBy(utc_month("ordered_at").alias("order_month"))
        .agg(
            count("*").alias("orders"),
            map_from_arrays(lit(list(percentiles)), approx_quantiles).alias(
                "quantiles"
            ),
        )
        .select(
            "order_month",
            "orders",
            explode("quantiles").alias("percentile", "order_value_cents"),
        )
        .select("order_month", "percentile", "orders", "order_value_cents")
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate p50, p90 and p99 order values per month."""
    return estimate_order_values(read_events(spark, data_dir))


def estimate_most_viewed(events: DataFrame, min_share: float = 0.0025) -> DataFrame:
    """Return every product with at least ``min_share`` of a week's views, and possibly some just below the threshold.

    The frequent-items sketch never underestimates a tracked item, and it tracks every item above its error bound.
    """
    # Overestimates can push more than 1 / min_share products over the threshold, so fetch twice as many candidates.
    top_k = min(2 * math.ceil(1 / min_share), _TRACKED_PRODUCTS)
    return (
        events.where(is_event_type(VIEW) & isnotnull("product_id"))
        .groupBy(utc_week().alias("week_start"))
        .agg(
            count("*").alias("week_views"),
            expr(f"approx_top_k(product_id, {top_k}, {_TRACKED_PRODUCTS}) as frequent"),
        )
        .selectExpr(
            "week_start", "week_views", "inline(frequent) as (product_id, approx_views)"
        )
        .where(safe_divide("approx_views", "week_views") >= min_share)
        .select("week_start", "product_id", "week_views", "approx_views")
    )


def approx_top_viewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report products whose estimated share of a week's views is at least 0.25%."""
    return estimate_most_viewed(read_events(spark, data_dir))
