"""The sales funnel: viewed, carted, purchased."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    expr,
    isnotnull,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from tillwise.functions.measures import (
    first_event,
    is_event_type,
    safe_divide,
    sum_columns,
)
from tillwise.functions.utc import utc_hour
from tillwise.operators.grouping import aggregate_by
from tillwise.operators.joins import lookup_join
from tillwise.plans.categories import with_category
from tillwise.schemas import CART_ADD, PURCHASE, VIEW
from tillwise.sources.inputs import read_events, read_products
from tillwise.sources.scratch import materialize_with_metrics

_FUNNEL_STEPS = {"viewed": VIEW, "carted": CART_ADD, "purchased": PURCHASE}
_SESSION_PRODUCT_KEYS = ["session_id", "product_id"]


def _step_counts() -> list[Column]:
    return [count_if(step).alias(step) for step in _FUNNEL_STEPS]


def _step_rates() -> dict[str, Column]:
    return {
        "cart_rate": safe_divide("carted", "viewed"),
        "purchase_rate": safe_divide("purchased", "carted"),
    }


def product_visits(events: DataFrame) -> DataFrame:
    """Return one row per session and product, flagging the funnel steps reached and any discounted view."""
    step_flags = [
        bool_or(is_event_type(event_type)).alias(step)
        for step, event_type in _FUNNEL_STEPS.items()
    ]
    saw_discount = bool_or(is_event_type(VIEW) & expr("on_sale is true")).alias(
        "saw_discount"
    )
    return (
        events.where(is_event_type(*_FUNNEL_STEPS.values()))
        .dropna(subset=_SESSION_PRODUCT_KEYS)
        .groupBy(*_SESSION_PRODUCT_KEYS)
        .agg(*step_flags, saw_discount)
    )


def count_funnel_steps(events: DataFrame, products: DataFrame) -> DataFrame:
    """Count (session, product) pairs at each step per category. Steps are independent, so a rate may exceed 1."""
    product_counts = product_visits(events).groupBy("product_id").agg(*_step_counts())
    category_counts = (
        with_category(product_counts, products)
        .groupBy("category")
        .agg(*sum_columns(*_FUNNEL_STEPS))
    )
    return category_counts.withColumns(
        {**_step_rates(), "overall_rate": safe_divide("purchased", "viewed")}
    )


def funnel_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report funnel conversion from view to cart to purchase for each category."""
    return count_funnel_steps(
        read_events(spark, data_dir), read_products(spark, data_dir)
    )


def _aggregate_step_times(events: DataFrame) -> DataFrame:
    """Compute the earliest event and the first or last step timestamps per session and product in a single scan."""

    def step_timestamp(event_type: str) -> Column:
        return when(
            is_event_type(event_type) & isnotnull("product_id"), col("event_timestamp")
        )

    return aggregate_by(
        events.where("session_id is not null"),
        _SESSION_PRODUCT_KEYS,
        first_event("source").alias("first"),
        F.min(step_timestamp(VIEW)).alias("first_view"),
        F.min(step_timestamp(CART_ADD)).alias("first_add"),
        F.max(step_timestamp(CART_ADD)).alias("last_add"),
        F.max(step_timestamp(PURCHASE)).alias("last_purchase"),
    )


def _flag_ordered_steps(step_times: DataFrame) -> DataFrame:
    """Flag the steps that the aggregated timestamps show were reached in order.

    For ambiguous rows, ``undecided`` holds the interval in which an intermediate cart add would complete the funnel.
    """
    adds_surround_interval = "first_add < first_view and first_view <= last_purchase and last_purchase < last_add"
    return step_times.selectExpr(
        "session_id",
        "first",
        "first_view is not null as viewed",
        "last_add >= first_view as carted",
        "first_add between first_view and last_purchase or last_add between first_view and last_purchase as purchased",
        f"if({adds_surround_interval}, struct(product_id, first_view, last_purchase), null) as undecided",
    )


def _merge_steps(steps: DataFrame, *keys: str) -> DataFrame:
    return aggregate_by(
        steps,
        keys,
        F.min("first").alias("first"),
        *[bool_or(step).alias(step) for step in _FUNNEL_STEPS],
    )


def _filter_cart_adds_between(
    events: DataFrame, start: int | None, end: int | None
) -> DataFrame:
    """Filter to cart adds in ``[start, end]``, in epoch microseconds. Null bounds return no rows and skip the scan."""
    in_range = col("event_timestamp").between(
        timestamp_micros(lit(start)), timestamp_micros(lit(end))
    )
    return (
        events.where(is_event_type(CART_ADD) & in_range)
        .selectExpr(*_SESSION_PRODUCT_KEYS, "event_timestamp as added_at")
        .dropna()
    )


def count_ordered_funnel(events: DataFrame) -> DataFrame:
    """Count sessions that viewed, then carted, then bought the same product, by the source of their first event.

    Sessions are never sorted: a cart add is in order if it is at or after the product's first view, and converts if it
    is also at or before the last purchase. A product's first and last adds are enough to decide this, unless one
    precedes all its views and the other follows all its purchases. Only then are the cart adds rescanned.
    """
    steps = _flag_ordered_steps(_aggregate_step_times(events)).withColumn(
        "hour", utc_hour("first.event_timestamp")
    )
    # A session's products are in different partitions, so map-side aggregation would add a sort for no benefit.
    # Partitioning by hour as well spreads a very long session across tasks to avoid skew.
    repartitioned = steps.repartition("session_id", "hour")
    merged_steps, metrics = materialize_with_metrics(
        _merge_steps(repartitioned, "session_id", "hour", "undecided").drop("hour"),
        start=F.min(unix_micros("undecided.first_view")),
        end=F.max(unix_micros("undecided.last_purchase")),
    )
    ambiguous_intervals = merged_steps.where("undecided is not null").select(
        "session_id", "undecided.*"
    )
    cart_adds = lookup_join(
        _filter_cart_adds_between(events, metrics["start"], metrics["end"]),
        ambiguous_intervals,
        _SESSION_PRODUCT_KEYS,
    ).selectExpr(
        "session_id", "added_at between first_view and last_purchase as purchased"
    )
    sessions = _merge_steps(
        merged_steps.unionByName(cart_adds, allowMissingColumns=True), "session_id"
    )
    return (
        sessions.where("viewed")
        .groupBy("first.source")
        .agg(*_step_counts())
        .withColumns(_step_rates())
    )


def ordered_funnel_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report session conversion through the ordered view, cart and purchase funnel for each traffic source."""
    return count_ordered_funnel(read_events(spark, data_dir))
