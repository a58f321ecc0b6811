"""Streaming alerts for cart adds that are not followed by a purchase of the product within an hour.

An add stays pending until the stream's arrival time passes the end of its conversion window. It then raises an alert
unless a matching purchase has been received. A late-arriving matching purchase retracts the alert.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, unix_micros
from pyspark.sql.streaming import DataStreamWriter

from tillwise.functions.measures import is_event_type
from tillwise.functions.money import convert_cents_to_currency, line_cents
from tillwise.functions.utc import (
    SECONDS_PER_HOUR,
    period_number,
    add_seconds,
    utc_date,
)
from tillwise.operators.joins import lookup_join
from tillwise.schemas import CART_ADD, PURCHASE
from tillwise.sources.changes import CURRENT_ROWS_VIEW, apply_row_changes
from tillwise.sources.inputs import Stream, stream_events
from tillwise.sources.merges import consolidate, union_with_existing
from tillwise.sources.scratch import cached
from tillwise.sources.warehouse import WriteStep, Table, Warehouse
from tillwise.streaming.runner import run_available_now, for_each_batch

CART_ALERTS = "cart_alerts"

_SESSION_PRODUCT_KEYS = ["session_id", "product_id"]
_CONVERSION_WINDOW_SECONDS = SECONDS_PER_HOUR


class _CartState(NamedTuple):
    alerts: Table
    waiting_adds: Table
    purchases: Table


def _get_cart_state(warehouse: Warehouse) -> _CartState:
    return _CartState(
        warehouse.table(CART_ALERTS, utc_date("carted_at"), CURRENT_ROWS_VIEW),
        warehouse.table(f"{CART_ALERTS}_waiting"),
        warehouse.table(
            f"{CART_ALERTS}_purchases", partition_by=utc_date("purchased_at")
        ),
    )


def _get_overlapping_dates(
    df: DataFrame, timestamp_col: str, offset_seconds: int
) -> list[str]:
    """Return the distinct UTC dates of each timestamp and of that timestamp plus the signed ``offset_seconds``."""
    boundary_dates = array(
        utc_date(timestamp_col), utc_date(add_seconds(timestamp_col, offset_seconds))
    )
    return [
        str(row.day)
        for row in df.select(explode(boundary_dates).alias("day")).distinct().collect()
    ]


def _with_converted_flag(adds: DataFrame, purchases: DataFrame) -> DataFrame:
    """Add a ``converted`` flag: whether the session bought the product within an hour after the add, bounds inclusive.

    The window spans two hourly buckets, so it is enough to check the last purchase in the add's bucket and the first
    in the next. Each add therefore joins to at most one row, regardless of the number of purchases.
    """
    stack_expr = "stack(2, own_slot, purchased_at, null, own_slot - 1, null, purchased_at) as (slot, now, next)"
    purchase_bounds = (
        purchases.withColumn(
            "own_slot", period_number("purchased_at", _CONVERSION_WINDOW_SECONDS)
        )
        .selectExpr(*_SESSION_PRODUCT_KEYS, stack_expr)
        .groupBy(*_SESSION_PRODUCT_KEYS, "slot")
        .agg(F.max("now").alias("last_in_slot"), F.min("next").alias("first_in_next"))
    )
    bucketed_adds = adds.withColumn(
        "slot", period_number("carted_at", _CONVERSION_WINDOW_SECONDS)
    )
    window_end = add_seconds("carted_at", _CONVERSION_WINDOW_SECONDS)
    is_converted = (col("last_in_slot") >= col("carted_at")) | (
        col("first_in_next") <= window_end
    )
    joined = lookup_join(
        bucketed_adds, purchase_bounds, [*_SESSION_PRODUCT_KEYS, "slot"], "left"
    )
    return joined.select(
        *adds.columns, is_converted.eqNullSafe(True).alias("converted")
    )


def _find_unconverted_adds(adds: DataFrame, state: _CartState) -> DataFrame:
    """Return the distinct cart adds with no stored purchase in their conversion window."""
    purchases = state.purchases.read(
        _get_overlapping_dates(adds, "carted_at", _CONVERSION_WINDOW_SECONDS)
    )
    return (
        _with_converted_flag(adds, purchases)
        .where("not converted")
        .drop("converted")
        .distinct()
    )


def _find_alerts_to_retract(
    purchases: DataFrame, state: _CartState
) -> DataFrame | None:
    """Return the active alerts whose cart adds are converted by ``purchases``, or None if there is no alerts table."""
    if not state.alerts.exists():
        return None
    alerts = state.alerts.read(
        _get_overlapping_dates(purchases, "purchased_at", -_CONVERSION_WINDOW_SECONDS)
    )
    return _with_converted_flag(alerts, purchases).where("converted").drop("converted")


def _process_batch(batch_df: DataFrame, state: _CartState, step: WriteStep) -> None:
    purchases = batch_df.where("is_purchase").selectExpr(
        *_SESSION_PRODUCT_KEYS, "event_timestamp as purchased_at"
    )
    new_adds = batch_df.where("not is_purchase").selectExpr(
        "event_id",
        "session_id",
        "user_id",
        "product_id",
        "event_timestamp as carted_at",
        "cart_value",
    )
    adds = union_with_existing(new_adds, state.waiting_adds)
    max_received_at = batch_df.agg(unix_micros(F.max("received_at"))).first()[0]
    is_expired = (
        lit(False)
        if max_received_at is None
        else unix_micros(add_seconds("carted_at", _CONVERSION_WINDOW_SECONDS))
        < max_received_at
    )

    # Overwrite the pending adds last, because a batch replayed after a restart must still be able to read them.
    state.purchases.append(purchases, step)
    new_alerts = _find_unconverted_adds(adds.where(is_expired), state)
    apply_row_changes(
        state.alerts, new_alerts, _find_alerts_to_retract(purchases, state), step
    )
    state.waiting_adds.replace(adds.where(~is_expired).distinct(), step)
    consolidate(state.purchases)


def _select_adds_and_purchases(events: DataFrame) -> DataFrame:
    return convert_cents_to_currency(
        events.where(is_event_type(CART_ADD, PURCHASE))
        .dropna(subset=_SESSION_PRODUCT_KEYS)
        .withColumns(
            {"is_purchase": is_event_type(PURCHASE), "cart_value_cents": line_cents()}
        )
        .select(
            "event_id",
            "event_timestamp",
            "received_at",
            "user_id",
            *_SESSION_PRODUCT_KEYS,
            "is_purchase",
            "cart_value_cents",
        )
    )


def watch_carts(events: Stream, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain the ``cart_alerts`` table, with one row per cart add that was evaluated and did not convert."""

    def write_batch(batch_df: DataFrame, step: WriteStep) -> None:
        with cached(batch_df):
            _process_batch(batch_df, _get_cart_state(warehouse), step)

    return for_each_batch(
        events, warehouse, CART_ALERTS, write_batch, _select_adds_and_purchases
    )


def flush_pending_carts(warehouse: Warehouse) -> None:
    """Evaluate all pending cart adds after the stream has stopped. The stream can still be resumed afterwards."""
    state = _get_cart_state(warehouse)
    if state.waiting_adds.partitions():
        apply_row_changes(
            state.alerts, _find_unconverted_adds(state.waiting_adds.read(), state)
        )
        state.waiting_adds.replace(state.waiting_adds.read(partitions=[]))


def stream_cart_abandonment(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Generate alerts for items not purchased within an hour of being added to the cart.

    Processes all available events, flushes the adds still pending from the last hour, and returns the active alerts.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    run_available_now(watch_carts(stream_events(spark, data_dir), warehouse))
    flush_pending_carts(warehouse)
    return warehouse.table(CART_ALERTS).read()
