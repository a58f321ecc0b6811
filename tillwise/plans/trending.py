"""Trending scores: the ratio of a product's recent average daily views to its baseline. Above 1 means trending up.

Views are pre-aggregated by product and day, so each window partition has at most one row per calendar day. A single
shuffle by product is then reused by the window, the following aggregation and the catalog join. The average columns are
named after the default window lengths, 7 and 28 days, even when other lengths are passed.
"""

from __future__ import annotations

import re
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, expr, lit, row_number

from tillwise.functions.measures import is_event_type
from tillwise.functions.utc import start_of_day, utc_date
from tillwise.operators.grouping import aggregate_by, window_by
from tillwise.schemas import VIEW
from tillwise.sources.inputs import read_events, read_products, filter_events_since
from tillwise.sources.warehouse import PARTITION_DATE, Warehouse, overwrite_and_read

RECENT_DAYS = 7
BASELINE_DAYS = 28

_PARTITION_DATE_PATTERN = re.compile(rf"/{PARTITION_DATE}=([\d-]+)/")

_RECENT_MEAN = "seven_day_avg_views"
_BASELINE_MEAN = "twenty_eight_day_avg_views"
_TRENDING_SCORE_EXPR = f"{_RECENT_MEAN} / {_BASELINE_MEAN} as trending_score"


def count_daily_views(events: DataFrame) -> DataFrame:
    """Count view events by day and product. Days without views produce no row."""
    views = events.where(is_event_type(VIEW))
    return views.groupBy(utc_date().alias("view_date"), "product_id").agg(
        count("*").alias("view_count")
    )


def _filter_to_catalog(df: DataFrame, products: DataFrame) -> DataFrame:
    return df.join(products.select("product_id").distinct(), "product_id")


def compute_latest_trending_scores(
    daily_views: DataFrame,
    recent_days: int = RECENT_DAYS,
    baseline_days: int = BASELINE_DAYS,
) -> DataFrame:
    """Compute each product's trending score as of its latest view date, from :func:`count_daily_views` output.

    The averages cover the product's most recent days with views, not calendar days.
    """
    return (
        daily_views.repartition("product_id")
        .withColumn(
            "recency",
            row_number().over(window_by("product_id").orderBy(desc("view_date"))),
        )
        .groupBy("product_id")
        .agg(
            F.max("view_date").alias("view_date"),
            expr(f"avg(view_count) filter (where recency <= {recent_days})").alias(
                _RECENT_MEAN
            ),
            expr(f"avg(view_count) filter (where recency <= {baseline_days})").alias(
                _BASELINE_MEAN
            ),
        )
        .selectExpr(
            "product_id",
            "view_date",
            _TRENDING_SCORE_EXPR,
            _RECENT_MEAN,
            _BASELINE_MEAN,
        )
    )


def score_trends(daily_views: DataFrame, products: DataFrame) -> DataFrame:
    """Join :func:`compute_latest_trending_scores` output to the catalog, keeping one name per product."""
    scores = compute_latest_trending_scores(daily_views)
    product_names = aggregate_by(
        products, ["product_id"], F.min("product_name").alias("product_name")
    )
    return product_names.join(scores, "product_id")


def trending_score(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Recompute product trending scores and overwrite the warehouse table.

    The score is a product's average views over its last 7 days with views, divided by the average over its last 28.
    """
    scores = score_trends(
        count_daily_views(read_events(spark, data_dir)), read_products(spark, data_dir)
    )
    return overwrite_and_read(
        Warehouse(spark, warehouse_dir).table("trending_score"), scores
    )


def compute_trending_history(
    daily_views: DataFrame,
    products: DataFrame,
    recent_days: int = RECENT_DAYS,
    baseline_days: int = BASELINE_DAYS,
) -> DataFrame:
    """Add moving averages and trending scores to :func:`count_daily_views` output, keeping only catalog products."""
    product_window = window_by("product_id").orderBy("view_date")
    moving_averages = {
        name: avg("view_count").over(product_window.rowsBetween(1 - days, 0))
        for name, days in ((_RECENT_MEAN, recent_days), (_BASELINE_MEAN, baseline_days))
    }
    avg_views = _filter_to_catalog(
        daily_views.repartition("product_id").withColumns(moving_averages), products
    )
    return avg_views.selectExpr(
        "*", _TRENDING_SCORE_EXPR, f"{_RECENT_MEAN} > {_BASELINE_MEAN} as trending_up"
    )


def trending_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's trending score on every day it was viewed, for charting."""
    return compute_trending_history(
        count_daily_views(read_events(spark, data_dir)), read_products(spark, data_dir)
    )


def _find_latest_view_date(events: DataFrame) -> date | None:
    """Find the latest view date. If partitioned by date, scan recent days first, doubling the lookback on a miss."""
    views = events.where(is_event_type(VIEW))
    start_dates = []
    if PARTITION_DATE in events.columns:
        partition_dates = sorted(
            {
                match[1]
                for file in events.inputFiles()
                if (match := _PARTITION_DATE_PATTERN.search(file))
            },
            reverse=True,
        )
        start_dates = [
            partition_dates[2**power - 1]
            for power in range(3, len(partition_dates).bit_length())
        ]
    for start_date in [*start_dates, None]:
        recent_views = (
            views
            if start_date is None
            else views.where(col(PARTITION_DATE) >= start_date)
        )
        if latest_date := recent_views.agg(utc_date(F.max("event_timestamp"))).first()[
            0
        ]:
            return latest_date
    return None


def score_calendar_trends(
    events: DataFrame,
    products: DataFrame,
    recent_days: int = RECENT_DAYS,
    baseline_days: int = BASELINE_DAYS,
) -> DataFrame:
    """Compute scores over calendar windows ending on the overall latest view date. Days without views count as 0."""
    as_of_date = _find_latest_view_date(events)
    if as_of_date is not None:
        events = filter_events_since(
            events, start_of_day(as_of_date - timedelta(days=baseline_days - 1))
        )
    is_recent = f"datediff(as_of_date, view_date) < {recent_days}"
    avg_views = (
        count_daily_views(events)
        .withColumn("as_of_date", lit(as_of_date).cast("date"))
        .groupBy("product_id", "as_of_date")
        .agg(
            expr(f"sum(if({is_recent}, view_count, 0)) / {recent_days}").alias(
                _RECENT_MEAN
            ),
            expr(f"sum(view_count) / {baseline_days}").alias(_BASELINE_MEAN),
        )
    )
    return _filter_to_catalog(avg_views, products).selectExpr("*", _TRENDING_SCORE_EXPR)


def trending_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trending scores as of the overall latest view date, counting days without views as 0.

    Unlike the stored score, this score decays when a product is no longer viewed, and it cannot exceed 4.
    """
    return score_calendar_trends(
        read_events(spark, data_dir), read_products(spark, data_dir)
    )
