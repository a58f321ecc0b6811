"""Top-down revenue forecasts for individual products, most of which have too few sales for a per-product model.

Purchases are sparse, but views and cart adds provide a much stronger signal. The shop's recent revenue is therefore
allocated to products in proportion to recency-weighted interactions * conversion rate * price. Each product's
conversion rate is smoothed towards the shop-wide rate, which matters less as the product accumulates purchases.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    rint,
    when,
)

from tillwise.functions.measures import is_event_type, sum_or_zero, sum_columns
from tillwise.functions.money import convert_cents_to_currency, line_cents
from tillwise.functions.utc import SECONDS_PER_DAY, period_number
from tillwise.schemas import CART_ADD, PURCHASE, VIEW
from tillwise.sources.inputs import read_events
from tillwise.sources.scratch import materialize

# Event weights decay exponentially with a 45-day half-life.
_DAILY_DECAY = 0.5 ** (1 / 45)
# Strength of the shop-wide conversion rate prior, as a pseudo-count of purchases.
_PRIOR_PURCHASES = 25


def _build_product_histories(
    events: DataFrame, first_day: int, origins: Sequence[int], lookback_days: int
) -> DataFrame:
    """Aggregate each product's history as of the end of each origin day, in a single pass over the events."""
    is_purchase = is_event_type(PURCHASE)
    age_days = expr("origin - day")
    decay_weight = F.pow(lit(_DAILY_DECAY), age_days)
    return (
        events.where(is_event_type(VIEW, CART_ADD, PURCHASE) & isnotnull("product_id"))
        .groupBy("product_id", "day")
        .agg(
            count("*").alias("touches"),
            count_if(is_purchase).alias("purchases"),
            F.sum("sale_price").alias("prices"),
            count("sale_price").alias("priced"),
            sum_or_zero(line_cents(), is_purchase).alias("cents"),
        )
        .withColumn("origin", explode(lit(list(origins))))
        .where(f"day between {first_day} and origin")
        .groupBy("origin", "product_id")
        .agg(
            *sum_columns("touches", "purchases"),
            F.sum(decay_weight * col("touches")).alias("attention"),
            expr("try_divide(sum(prices), sum(priced)) as price"),
            F.sum(decay_weight * col("cents")).alias("weighted_cents"),
            sum_or_zero("cents", age_days < lookback_days).alias("recent_cents"),
        )
    )


def _with_shop_aggregates(histories: DataFrame, *agg_exprs: str) -> DataFrame:
    """Add aggregates over all products. There is only one row per origin, so they are safe to broadcast."""
    return histories.join(
        broadcast(histories.groupBy("origin").agg(*map(expr, agg_exprs))), "origin"
    )


def _with_expected_daily_cents(histories: DataFrame, first_day: int) -> DataFrame:
    """Add ``daily_cents``, the expected daily revenue after the origin.

    Products with only views have no price, so it is imputed with the average price. Otherwise, the revenue from all
    future first sales would be allocated to products that have already sold.
    """
    with_shop_stats = _with_shop_aggregates(
        histories,
        "try_divide(sum(touches), sum(purchases)) as touches_per_purchase",
        "avg(price) as usual_price",
    )
    smoothed_conversion = f"(purchases + {_PRIOR_PURCHASES}) / (touches + {_PRIOR_PURCHASES} * touches_per_purchase)"
    with_demand = with_shop_stats.selectExpr(
        "*",
        f"attention * {smoothed_conversion} * greatest(coalesce(price, usual_price), 0) as demand",
    )
    with_allocation_rate = _with_shop_aggregates(
        with_demand,
        "greatest(try_divide(sum(weighted_cents), sum(demand)), 0) as cents_per_demand",
    )
    weighted_days = (1 - F.pow(lit(_DAILY_DECAY), col("origin") - first_day + 1)) / (
        1 - _DAILY_DECAY
    )
    return with_allocation_rate.withColumn(
        "daily_cents", expr("demand * cents_per_demand") / weighted_days
    )


def forecast_products(events: DataFrame, horizon_days: int = 30) -> DataFrame:
    """Forecast each sold product's revenue for the next ``horizon_days`` and backtest on the last ``horizon_days``."""
    events = events.withColumn("day", period_number("event_timestamp", SECONDS_PER_DAY))
    first_day, last_day = (
        events.where(is_event_type(PURCHASE))
        .agg(F.min("day"), F.max("day"))
        .fillna(0)
        .first()
    )
    histories = materialize(
        _build_product_histories(
            events, first_day, [last_day - horizon_days, last_day], horizon_days
        )
    )
    is_latest_origin = col("origin") == last_day
    forecast_cents = rint(col("daily_cents") * horizon_days)
    return convert_cents_to_currency(
        _with_expected_daily_cents(histories, first_day)
        .where("purchases > 0")
        .groupBy("product_id")
        .agg(
            F.max(when(is_latest_origin, col("recent_cents"))).alias(
                "holdout_actual_cents"
            ),
            F.max(when(~is_latest_origin, forecast_cents)).alias(
                "holdout_forecast_cents"
            ),
            F.max(when(is_latest_origin, forecast_cents)).alias("next_forecast_cents"),
        )
    )


def product_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each sold product's total revenue over the next 30 days, including products that rarely sell.

    The holdout columns compare forecast and actual revenue over the last 30 days, for products with earlier sales.
    """
    return forecast_products(read_events(spark, data_dir))
