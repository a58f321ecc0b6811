"""Traffic metrics by session, hour of week and source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    lit,
    pmod,
    weekday,
)

from tillwise.functions.measures import (
    first_event,
    is_event_type,
    safe_divide,
    sum_or_zero,
    type_counts,
)
from tillwise.functions.money import convert_cents_to_currency, line_cents
from tillwise.functions.utc import SECONDS_PER_HOUR, period_number, utc_date
from tillwise.operators.grouping import aggregate_by
from tillwise.schemas import PURCHASE
from tillwise.sources.inputs import read_events
from tillwise.sources.scratch import materialize_with_metrics


def _sum_revenue_cents() -> Column:
    return sum_or_zero(line_cents(), is_event_type(PURCHASE)).alias("revenue_cents")


def summarize_sessions(events: DataFrame) -> DataFrame:
    """Aggregate events by session, taking the first non-null user and source. A later return extends its session."""
    return convert_cents_to_currency(
        aggregate_by(
            events.where("session_id is not null"),
            ["session_id"],
            *[
                first_event(name, where=isnotnull(name))[name].alias(name)
                for name in ("user_id", "source")
            ],
            F.min("event_timestamp").alias("started_at"),
            F.max("event_timestamp").alias("ended_at"),
            count("*").alias("events"),
            *type_counts(),
            _sum_revenue_cents(),
        )
    )


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per session with its user, source, start and end times, event counts and revenue."""
    return summarize_sessions(read_events(spark, data_dir))


def aggregate_by_hour_of_week(events: DataFrame) -> DataFrame:
    """Aggregate traffic and revenue for all 168 hours of the week, including empty ones. Weekday 0 is Monday."""
    hour_of_week = weekday(utc_date()) * 24 + pmod(
        period_number("event_timestamp", SECONDS_PER_HOUR), 24
    )
    hourly_metrics = events.groupBy(hour_of_week.alias("hour_of_week")).agg(
        count("*").alias("events"),
        count_distinct("session_id").alias("sessions"),
        count_if(is_event_type(PURCHASE)).alias("purchases"),
        _sum_revenue_cents(),
    )
    # Safe to broadcast: each side of this join has at most 168 rows.
    all_hours = events.sparkSession.range(0, 7 * 24, numPartitions=1).toDF(
        "hour_of_week"
    )
    return convert_cents_to_currency(
        all_hours.join(broadcast(hourly_metrics), "hour_of_week", "left")
        .fillna(0)
        .select(
            expr("int(hour_of_week div 24) as weekday"),
            expr("int(hour_of_week % 24) as hour_of_day"),
            *hourly_metrics.columns[1:],
            safe_divide("events", events.agg(count("*")).scalar()).alias("event_share"),
        )
    )


def seasonality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic and revenue by weekday and hour of day.

    A session is counted in every hour in which it has an event.
    """
    return aggregate_by_hour_of_week(read_events(spark, data_dir))


def aggregate_by_source(events: DataFrame) -> DataFrame:
    """Aggregate users, sessions, conversion and revenue by source. Each event is attributed to its own source."""
    # Grouping sets on (source, session) and (source, user) avoid three separate distinct counts.
    grouping_sets = [["source", "session_id"], ["source", "user_id"]]
    preaggregated = events.groupingSets(
        grouping_sets, "source", "session_id", "user_id"
    ).agg(
        expr("grouping(user_id) = 1 as by_session"),
        bool_or(is_event_type(PURCHASE)).alias("bought"),
        _sum_revenue_cents(),
    )
    source_totals, metrics = materialize_with_metrics(
        preaggregated.groupBy("source").agg(
            count("user_id").alias("users"),
            count("session_id").alias("sessions"),
            expr("count(session_id) filter (where bought) as buying_sessions"),
            expr("sum(revenue_cents) filter (where by_session) as revenue_cents"),
        ),
        overall=sum_or_zero("revenue_cents"),
    )
    return convert_cents_to_currency(
        source_totals.select(
            "source",
            "users",
            "sessions",
            "buying_sessions",
            safe_divide("buying_sessions", "sessions").alias("conversion_rate"),
            "revenue_cents",
            safe_divide("revenue_cents", lit(metrics["overall"])).alias(
                "revenue_share"
            ),
        )
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users, sessions, conversion and revenue for each traffic source."""
    return aggregate_by_source(read_events(spark, data_dir))
