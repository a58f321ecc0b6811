"""Data quality checks and arrival latency reports for the source tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from tillwise.functions.measures import is_event_type, sum_or_zero, sum_columns
from tillwise.functions.money import convert_cents_to_currency, line_cents
from tillwise.functions.utc import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    seconds_between,
    utc_date,
    utc_hour,
)
from tillwise.operators.quantiles import exact_percentiles
from tillwise.schemas import CART_ADD, EVENT_TYPES, PURCHASE, RETURN, REVIEW
from tillwise.sources.inputs import read_events, read_products


def _event_failure_conditions() -> dict[str, Column]:
    """Return the failure condition of each row-level event check, keyed by check name."""
    quantity = col("quantity")
    return {
        "unknown_event_type": ~is_event_type(*EVENT_TYPES),
        "missing_user": isnull("user_id"),
        "missing_session": isnull("session_id"),
        "missing_product": isnull("product_id"),
        "missing_price": is_event_type(CART_ADD, PURCHASE, RETURN)
        & isnull("sale_price"),
        "bad_quantity": quantity.isNull()
        | when(is_event_type(RETURN), quantity >= 0).otherwise(quantity <= 0),
        "bad_rating": is_event_type(REVIEW)
        & F.expr("rating is null or rating not between 1 and 5"),
        "future_timestamp": F.expr("event_timestamp > received_at"),
    }


def _unpivot_check_counts(table_name: str, counts: DataFrame) -> DataFrame:
    checks = counts.unpivot("total_rows", None, "check_name", "failed_rows")
    return checks.select(
        lit(table_name).alias("table_name"), "check_name", "failed_rows", "total_rows"
    )


def check_quality(events: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per check with its failed row count, even if zero. A source row can fail several checks."""
    failure_conditions = _event_failure_conditions()
    product_counts = events.groupBy("product_id").agg(
        count("*").alias("total_rows"),
        *[
            count_if(condition).alias(name)
            for name, condition in failure_conditions.items()
        ],
    )
    catalog_ids = products.selectExpr("product_id", "true as is_listed").distinct()
    event_failure_counts = product_counts.join(catalog_ids, "product_id", "left").agg(
        *[
            sum_or_zero(name).alias(name)
            for name in ["total_rows", *failure_conditions]
        ],
        sum_or_zero(
            "total_rows", F.expr("product_id is not null and is_listed is null")
        ).alias("orphan_product"),
    )
    duplicate_counts = events.selectExpr(
        "count(*) as total_rows",
        "count(*) - count(distinct event_id) as repeated_event",
    )
    catalog_failure_counts = products.selectExpr(
        "count(*) as total_rows",
        "count(*) - count(distinct product_id) as repeated_product_id",
        "count_if(regular_price is null or regular_price <= 0) as bad_regular_price",
    )
    return (
        _unpivot_check_counts("live_events", duplicate_counts)
        .unionByName(_unpivot_check_counts("live_events", event_failure_counts))
        .unionByName(_unpivot_check_counts("products", catalog_failure_counts))
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run twelve data quality checks on the events and products tables. Use this before relying on the reports."""
    return check_quality(read_events(spark, data_dir), read_products(spark, data_dir))


def _arrival_delay_seconds() -> Column:
    return seconds_between("event_timestamp", "received_at")


def compute_arrival_latency(events: DataFrame) -> DataFrame:
    """Compute statistics per event date on the seconds from event time to arrival. Percentiles are exact."""
    delay = col("delay")
    count_exprs = {
        "events": count("*"),
        "early_events": count_if(delay < 0),
        "over_one_hour": count_if(delay > SECONDS_PER_HOUR),
        "over_one_day": count_if(delay > SECONDS_PER_DAY),
    }
    agg_exprs = [
        *[expr.alias(name) for name, expr in count_exprs.items()],
        F.max(delay).alias("max_delay"),
    ]
    delays = events.select(
        utc_date().alias("event_date"), _arrival_delay_seconds().alias("delay")
    )
    daily_stats = exact_percentiles(
        delays, ["event_date"], "delay", [50, 99], also=agg_exprs
    )
    return daily_stats.selectExpr(
        "event_date",
        *count_exprs,
        "p50 as median_delay",
        "p99 as p99_delay",
        "max_delay",
    )


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival latency per event date, to help size the lookback window.

    ``early_events`` counts events received before their own timestamp, which have negative delays.
    """
    return compute_arrival_latency(read_events(spark, data_dir))


def find_outages(
    events: DataFrame,
    late_threshold_seconds: int = SECONDS_PER_HOUR,
    min_late_events: int = 5,
) -> DataFrame:
    """Find outages per event type: sequences of hours in which most events arrived late, with their last arrival time.

    An outage ends only at an hour in which at least half of the events arrived on time; hours without events do not
    end it. Outages with fewer than ``min_late_events`` late events may be noise and are flagged ``is_minor``. Events
    are pre-aggregated, so each window partition has at most one row per calendar hour.
    """
    is_late = _arrival_delay_seconds() > late_threshold_seconds
    hourly_stats = events.groupBy("event_type", utc_hour().alias("hour")).agg(
        (2 * count_if(is_late) > count("*")).alias("is_held_back"),
        count_if(is_late).alias("late_events"),
        sum_or_zero(line_cents(), is_late & is_event_type(PURCHASE)).alias(
            "late_revenue_cents"
        ),
        F.max("received_at").alias("last_received_at"),
    )
    return convert_cents_to_currency(
        hourly_stats.withColumn(
            "run",
            F.expr(
                "count_if(not is_held_back) over (partition by event_type order by hour)"
            ),
        )
        .where("is_held_back")
        .groupBy("event_type", "run")
        .agg(
            F.min("hour").alias("first_hour"),
            F.max("hour").alias("last_hour"),
            *sum_columns("late_events", "late_revenue_cents"),
            F.max("last_received_at").alias("last_received_at"),
        )
        .withColumn("is_minor", col("late_events") < min_late_events)
        .drop("run")
    )


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the intervals in which the event feed was delayed, and the revenue that arrived late."""
    return find_outages(read_events(spark, data_dir))
