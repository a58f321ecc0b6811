"""Repeat purchase metrics per customer and per weekly cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, first, isnotnull, lit, unix_date

from tillwise.functions.measures import is_event_type, safe_divide, sum_or_zero
from tillwise.functions.money import convert_cents_to_currency, line_cents
from tillwise.functions.utc import SECONDS_PER_DAY, seconds_between, utc_date, utc_week
from tillwise.operators.grouping import window_by
from tillwise.schemas import PURCHASE
from tillwise.sources.inputs import read_events
from tillwise.sources.scratch import materialize_with_metrics


def profile_buyers(events: DataFrame) -> DataFrame:
    """Compute each buyer's order count, revenue, order frequency and recency.

    An order is a user's purchases in one session, timestamped at the first purchase. Recency is measured from the
    latest order in the dataset, so the result does not depend on when the job runs.
    """
    buyers, metrics = materialize_with_metrics(
        events.where(is_event_type(PURCHASE))
        .dropna(subset=["user_id", "session_id"])
        .groupBy("user_id", "session_id")
        .agg(
            F.min("event_timestamp").alias("ordered_at"),
            F.sum(line_cents()).alias("cents"),
        )
        .groupBy("user_id")
        .agg(
            count("*").alias("orders"),
            sum_or_zero("cents").alias("total_revenue_cents"),
            F.min("ordered_at").alias("first_order_at"),
            F.max("ordered_at").alias("last_order_at"),
        ),
        latest_day=F.max(unix_date(utc_date("last_order_at"))),
    )
    active_days = seconds_between("first_order_at", "last_order_at") / SECONDS_PER_DAY
    recency_days = lit(metrics["latest_day"]) - unix_date(utc_date("last_order_at"))
    return convert_cents_to_currency(buyers).select(
        "user_id",
        "orders",
        expr("orders > 1 as is_repeat"),
        "total_revenue",
        "first_order_at",
        "last_order_at",
        safe_divide(active_days, expr("orders - 1")).alias("mean_days_between"),
        recency_days.alias("days_since_last_order"),
    )


def repeat_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each buyer's order count, revenue, order frequency and recency, flagging repeat customers."""
    return profile_buyers(read_events(spark, data_dir))


def compute_cohort_retention(events: DataFrame) -> DataFrame:
    """Compute weekly buyers, retention and revenue for each cohort of users who first purchased in the same week."""
    # Both windows run over weekly aggregates, so each window partition has at most one row per week.
    return convert_cents_to_currency(
        events.where(is_event_type(PURCHASE) & isnotnull("user_id"))
        .groupBy("user_id", utc_week().alias("week"))
        .agg(F.sum(line_cents()).alias("cents"))
        .withColumn("cohort_week", F.min("week").over(window_by("user_id")))
        .groupBy(
            "cohort_week", expr("int(datediff(week, cohort_week) div 7) as weeks_since")
        )
        .agg(count("*").alias("buyers"), sum_or_zero("cents").alias("revenue_cents"))
        .withColumn(
            "cohort_size",
            first("buyers").over(
                Window.partitionBy("cohort_week").orderBy("weeks_since")
            ),
        )
        .withColumn("retention", expr("buyers / cohort_size"))
        .select(
            "cohort_week",
            "weeks_since",
            "cohort_size",
            "buyers",
            "retention",
            "revenue_cents",
        )
    )


def repeat_customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly retention of buyers, grouped by the week of their first purchase."""
    return compute_cohort_retention(read_events(spark, data_dir))
