"""Gap-filled revenue time series.

Time is an integer number of steps since the epoch. A series has one row per step, so its length is bounded by the date
range regardless of event volume. Window functions and model fits can therefore safely process a whole series at once.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    expr,
    lit,
    timestamp_seconds,
    unix_date,
)

from tillwise.functions.measures import is_event_type, sum_or_zero
from tillwise.functions.money import convert_cents_to_currency, line_cents
from tillwise.functions.utc import SECONDS_PER_DAY, SECONDS_PER_HOUR, period_number
from tillwise.operators.gaps import fill_gaps
from tillwise.plans.categories import with_category
from tillwise.schemas import PURCHASE
from tillwise.sources.inputs import read_events, read_products
from tillwise.sources.scratch import materialize_with_metrics

DAYS_PER_WEEK = 7
HOURS_PER_DAY = 24
HOURS_PER_WEEK = DAYS_PER_WEEK * HOURS_PER_DAY
HORIZON_DAYS = 30


@dataclass(frozen=True)
class Series:
    """A set of time series spanning steps ``first`` to ``last``.

    ``points`` has the columns ``series``, ``step``, ``revenue`` and ``is_filled``.
    """

    points: DataFrame
    first: int
    last: int

    @classmethod
    def from_totals(cls, totals: DataFrame, min_observations: int = 1) -> Series:
        """Build series from at most one ``revenue`` row per ``series`` and ``step``, filling missing steps with 0.

        Series with fewer than ``min_observations`` rows are dropped, but still contribute to the overall step range.
        """
        totals, metrics = materialize_with_metrics(
            totals, first=F.min("step"), last=F.max("step")
        )
        first_step, last_step = (
            (metrics["first"], metrics["last"]) if metrics["rows"] else (0, -1)
        )
        if min_observations > 1:
            with_counts = totals.withColumn(
                "rows", count("*").over(Window.partitionBy("series"))
            )
            totals = with_counts.where(col("rows") >= min_observations).drop("rows")
        return cls(
            fill_gaps(totals, ["series"], "step", first_step, last_step),
            first_step,
            last_step,
        )

    def if_at_least(self, min_steps: int) -> Series:
        """Return ``self`` if it spans at least ``min_steps`` steps, otherwise a copy with no points."""
        return (
            self
            if self.last - self.first + 1 >= min_steps
            else replace(self, points=self.points.where(lit(False)))
        )


def step_to_date(step_column: str = "step") -> Column:
    """Convert a daily step to a date."""
    return date_from_unix_date(step_column)


def step_to_hour(step_column: str = "step") -> Column:
    """Convert an hourly step to the timestamp at the start of that hour."""
    return timestamp_seconds(col(step_column) * SECONDS_PER_HOUR)


def _build_shop_series(revenue: DataFrame, step: Column) -> Series:
    revenue_or_zero = expr("coalesce(total_revenue, 0) as revenue")
    return Series.from_totals(
        revenue.select(
            lit("shop").alias("series"),
            step.cast("bigint").alias("step"),
            revenue_or_zero,
        )
    )


def daily_series(daily_revenue: DataFrame) -> Series:
    """Build the shop-level series from a daily revenue table."""
    return _build_shop_series(daily_revenue, unix_date("sale_date"))


def hourly_series(hourly_revenue: DataFrame) -> Series:
    """Build the shop-level series from an hourly revenue table."""
    return _build_shop_series(
        hourly_revenue, period_number("sale_hour", SECONDS_PER_HOUR)
    )


def _aggregate_revenue_by(
    purchases: DataFrame, key_column: str, step_seconds: int
) -> DataFrame:
    group_keys = [
        col(key_column).alias("series"),
        period_number("event_timestamp", step_seconds).alias("step"),
    ]
    return convert_cents_to_currency(
        purchases.groupBy(*group_keys).agg(
            sum_or_zero(line_cents()).alias("revenue_cents")
        )
    )


def category_series(
    events: DataFrame, products: DataFrame, step_seconds: int = SECONDS_PER_DAY
) -> Series:
    """Build one series per category with purchases, including the null category.

    Every series runs from the shop's first purchase to its last.
    """
    purchases = with_category(events.where(is_event_type(PURCHASE)), products)
    return Series.from_totals(
        _aggregate_revenue_by(purchases, "category", step_seconds)
    )


def product_series(events: DataFrame, min_selling_days: int) -> Series:
    """Build one daily series per product sold on at least ``min_selling_days`` days.

    Every series runs from the shop's first purchase to its last.
    """
    totals = _aggregate_revenue_by(
        events.where(is_event_type(PURCHASE)), "product_id", SECONDS_PER_DAY
    )
    series = Series.from_totals(totals, min_selling_days)
    return replace(series, points=series.points.where("series is not null"))


def forecast_frame_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly revenue per category as training data, filling hours without sales with 0."""
    series = category_series(
        read_events(spark, data_dir), read_products(spark, data_dir), SECONDS_PER_HOUR
    )
    return series.points.select(
        expr("series as category"),
        step_to_hour().alias("sale_hour"),
        expr("revenue as total_revenue"),
        "is_filled",
    )


def build_daily_product_sales(events: DataFrame) -> DataFrame:
    """Return gap-filled daily revenue and units per product, from the product's first sale to the shop's last sale."""
    daily_totals, metrics = materialize_with_metrics(
        events.where(is_event_type(PURCHASE))
        .groupBy(
            "product_id",
            period_number("event_timestamp", SECONDS_PER_DAY).alias("step"),
        )
        .agg(
            sum_or_zero(line_cents()).alias("total_revenue_cents"),
            sum_or_zero("quantity").alias("units_sold"),
        ),
        last=F.max("step"),
    )
    product_sales = convert_cents_to_currency(
        daily_totals.where("product_id is not null")
    )
    filled_sales = fill_gaps(
        product_sales, ["product_id"], "step", first=None, last=metrics["last"]
    )
    return filled_sales.select(
        "product_id",
        step_to_date().alias("sale_date"),
        "total_revenue",
        "units_sold",
        "is_filled",
    )


def forecast_frame_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales per sold product as training data, filling days without sales with 0."""
    return build_daily_product_sales(read_events(spark, data_dir))
