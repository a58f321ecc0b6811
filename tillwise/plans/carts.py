"""Cart abandonment, cart recovery and stockout substitution reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, count_distinct, expr, isnotnull, lit

from tillwise.functions.measures import first_event, is_event_type, sum_or_zero
from tillwise.functions.money import convert_cents_to_currency, line_cents
from tillwise.functions.utc import SECONDS_PER_HOUR, seconds_between
from tillwise.operators.asof import asof_join
from tillwise.operators.grouping import aggregate_by
from tillwise.operators.joins import lookup_join
from tillwise.operators.ordered import nearest_non_null, build_ordered_rows
from tillwise.schemas import CART_ADD, FAILED_ADD, PURCHASE
from tillwise.sources.inputs import read_events
from tillwise.sources.scratch import materialize, materialize_with_metrics

_SESSION_PRODUCT_KEYS = ["session_id", "product_id"]
_USER_PRODUCT_KEYS = ["user_id", "product_id"]
_EVENT_COLUMNS = ["event_id", "event_timestamp", "event_type", *_SESSION_PRODUCT_KEYS]


def find_abandoned_sessions(events: DataFrame) -> DataFrame:
    """Return cart metrics for sessions with at least one cart add and no purchases."""
    # Purchase rows distort the cart metrics only for sessions that are filtered out below.
    sessions = aggregate_by(
        events.where(is_event_type(CART_ADD, PURCHASE) & isnotnull("session_id")),
        ["session_id"],
        F.min("user_id").alias("user_id"),
        count("*").alias("cart_adds"),
        count_distinct("product_id").alias("cart_products"),
        sum_or_zero("quantity").alias("cart_units"),
        sum_or_zero(line_cents()).alias("cart_value_cents"),
        F.max("event_timestamp").alias("last_add_at"),
        bool_or(is_event_type(PURCHASE)).alias("bought"),
    )
    return convert_cents_to_currency(sessions.where("not bought").drop("bought"))


def abandoned_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report abandoned carts with their user and cart value."""
    return find_abandoned_sessions(read_events(spark, data_dir))


def find_recovered_items(events: DataFrame) -> DataFrame:
    """Match cart items not purchased in their session to the user's next purchase of the same product."""
    events = events.dropna(subset=_SESSION_PRODUCT_KEYS).select(
        *_EVENT_COLUMNS, "user_id", "sale_price"
    )
    purchases = materialize(events.where(is_event_type(PURCHASE)))
    user_purchases = purchases.where("user_id is not null")

    # Most carted products are never bought by the same user, so joining here first shrinks the input to later joins.
    last_purchases = user_purchases.groupBy(*_USER_PRODUCT_KEYS).agg(
        F.max("event_timestamp").alias("last_purchase")
    )
    cart_items = (
        lookup_join(
            events.where(is_event_type(CART_ADD) & isnotnull("user_id")),
            last_purchases,
            _USER_PRODUCT_KEYS,
        )
        .where("event_timestamp < last_purchase")
        .groupBy("user_id", *_SESSION_PRODUCT_KEYS)
        .agg(F.min("event_timestamp").alias("carted_at"))
    )
    abandoned = lookup_join(
        cart_items,
        purchases.select(*_SESSION_PRODUCT_KEYS).distinct(),
        _SESSION_PRODUCT_KEYS,
        "left_anti",
    )

    # The abandoning session has no purchase of the product, so any purchase found here is in another session.
    first_purchase = first_event("session_id", "sale_price").alias("first")
    deduplicated_purchases = aggregate_by(
        user_purchases, [*_USER_PRODUCT_KEYS, "event_timestamp"], first_purchase
    ).selectExpr(
        *_USER_PRODUCT_KEYS,
        "first.session_id as purchase_session_id",
        "event_timestamp as purchased_at",
        "first.sale_price",
    )
    matched = asof_join(
        abandoned,
        deduplicated_purchases,
        _USER_PRODUCT_KEYS,
        "carted_at",
        "purchased_at",
        "forward",
        allow_equal=False,
    )
    return matched.withColumn(
        "hours_to_purchase",
        seconds_between("carted_at", "purchased_at") / SECONDS_PER_HOUR,
    )


def repeat_after_abandon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report abandoned cart items that were purchased in a later session, with the time to purchase."""
    return find_recovered_items(read_events(spark, data_dir))


def _with_substitutes(
    stockouts: DataFrame, cart_adds: DataFrame, row_count: int
) -> DataFrame:
    """Match each stockout to the first different product added to the cart strictly later in the same session.

    This is the next cart add, unless that add is for the failed product, in which case the next product change is used.
    """
    cart_events = stockouts.withColumn("is_stockout", lit(True)).unionByName(
        cart_adds.withColumn("is_stockout", lit(False)), allowMissingColumns=True
    )
    sort_keys = ["event_timestamp", "is_stockout", "event_id", "product_id"]
    timeline = (
        build_ordered_rows(cart_events, ["session_id"], sort_keys, size=row_count)
        .after(next_added=nearest_non_null(expr("if(is_stockout, null, product_id)")))
        .after(
            next_change=nearest_non_null(
                expr("if(is_stockout, null, nullif(next_added, product_id))")
            )
        )
    )
    return timeline.rows.where("is_stockout").selectExpr(
        "session_id",
        "product_id as failed_product_id",
        "if(next_added = product_id, next_change, next_added) as substitute_product_id",
    )


def find_substitutes(events: DataFrame) -> DataFrame:
    """For each product with a failed add, count the sessions that carted and bought each substitute (null if none)."""
    events = events.dropna(subset=_SESSION_PRODUCT_KEYS).select(*_EVENT_COLUMNS)
    failures = events.where(is_event_type(FAILED_ADD))
    stockouts, stockout_metrics = materialize_with_metrics(
        failures.groupBy(*_SESSION_PRODUCT_KEYS).agg(
            F.min("event_timestamp").alias("event_timestamp")
        )
    )
    affected_sessions = stockouts.select("session_id").distinct()
    session_events, event_metrics = materialize_with_metrics(
        lookup_join(
            events.where(is_event_type(CART_ADD, PURCHASE)),
            affected_sessions,
            ["session_id"],
            "left_semi",
        ).distinct()
    )

    cart_adds = session_events.where(is_event_type(CART_ADD))
    purchases = session_events.where(is_event_type(PURCHASE))
    substitutes = _with_substitutes(
        stockouts, cart_adds, stockout_metrics["rows"] + event_metrics["rows"]
    )
    purchased_items = purchases.selectExpr(
        "session_id", "product_id as substitute_product_id", "true as bought"
    ).distinct()
    substitution_counts = (
        lookup_join(
            substitutes,
            purchased_items,
            ["session_id", "substitute_product_id"],
            "left",
        )
        .groupBy("failed_product_id", "substitute_product_id")
        .agg(count("*").alias("sessions"), count("bought").alias("purchased_sessions"))
    )
    stockout_counts = stockouts.groupBy(expr("product_id as failed_product_id")).agg(
        count("*").alias("stockouts")
    )
    with_stockouts = lookup_join(
        substitution_counts, stockout_counts, ["failed_product_id"]
    )
    return with_stockouts.selectExpr(
        *substitution_counts.columns, "sessions / stockouts as share"
    )


def stockout_substitutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the substitute products that users add to the cart after a stockout.

    ``share`` is the fraction of a product's stockouts that led to this substitute.
    """
    return find_substitutes(read_events(spark, data_dir))
