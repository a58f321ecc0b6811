"""Streaming alerts for products that are added to a cart or purchased at a record low price.

The only state is the table of record-low events. Additional events can only lower the running minimum, so an event that
is not a record low can never become one, or be another event's previous low. It can be discarded immediately.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import DataStreamWriter

from tillwise.functions.measures import is_event_type
from tillwise.operators.joins import lookup_join
from tillwise.operators.ordered import lowest, build_ordered_rows
from tillwise.schemas import CART_ADD, PURCHASE
from tillwise.sources.changes import CURRENT_ROWS_VIEW, apply_row_changes
from tillwise.sources.inputs import Stream, stream_events
from tillwise.sources.scratch import cached, materialize
from tillwise.sources.warehouse import WriteStep, Table, Warehouse
from tillwise.streaming.runner import run_available_now, for_each_batch

RECORD_LOWS = "record_low_prices"

_PRODUCT_TIMESTAMP_KEYS = ["product_id", "event_timestamp"]


def _extract_prices(events: DataFrame) -> DataFrame:
    priced_events = events.where(is_event_type(CART_ADD, PURCHASE)).where(
        "product_id is not null and sale_price > 0"
    )
    return priced_events.select("event_id", *_PRODUCT_TIMESTAMP_KEYS, "sale_price")


def find_record_lows(prices: DataFrame) -> DataFrame:
    """Return the distinct events priced below ``previous_low``, the product's minimum over strictly earlier events.

    ``previous_low`` is null for events at a product's first timestamp, which set the baseline but raise no alert.
    """
    min_prices = prices.groupBy(*_PRODUCT_TIMESTAMP_KEYS).agg(
        F.min("sale_price").alias("low")
    )
    history = build_ordered_rows(
        min_prices, ["product_id"], ["event_timestamp"]
    ).before(previous_low=lowest(col("low")))
    record_lows = history.rows.where("previous_low is null or low < previous_low").drop(
        "low"
    )
    return (
        lookup_join(prices, record_lows, _PRODUCT_TIMESTAMP_KEYS)
        .where("previous_low is null or sale_price < previous_low")
        .distinct()
    )


def _update_record_lows(prices: DataFrame, table: Table, step: WriteStep) -> None:
    if not table.exists():
        apply_row_changes(table, find_record_lows(prices), step=step)
    elif not table.has_taken(step):
        product_ids = prices.select("product_id").distinct()
        existing = table.read(product_ids.agg(table.partitions_touched()).first()[0])
        old_lows = materialize(
            lookup_join(existing, product_ids, ["product_id"], "left_semi")
        )
        updated_lows = materialize(
            find_record_lows(old_lows.drop("previous_low").unionByName(prices))
        )
        apply_row_changes(
            table,
            updated_lows.subtract(old_lows),
            old_lows.subtract(updated_lows),
            step,
        )


def watch_prices(
    events: Stream, warehouse: Warehouse, buckets: int = 16
) -> DataStreamWriter:
    """Maintain the ``record_low_prices`` table. A late-arriving event may retract or update subsequent record lows.

    The table is hash-partitioned by product, so each batch reads only the buckets containing its products.
    """
    table = warehouse.keyed_table(
        RECORD_LOWS, ["product_id"], buckets, CURRENT_ROWS_VIEW
    )

    def write_batch(prices: DataFrame, step: WriteStep) -> None:
        with cached(prices):
            _update_record_lows(prices, table, step)

    return for_each_batch(events, warehouse, RECORD_LOWS, write_batch, _extract_prices)


def read_price_alerts(warehouse: Warehouse) -> DataFrame:
    """Return the active alerts: record lows that have a previous low, with the relative price drop."""
    alerts = warehouse.table(RECORD_LOWS).read().where("previous_low is not null")
    return alerts.withColumn(
        "drop_ratio", expr("(previous_low - sale_price) / previous_low")
    )


def stream_price_drop_alerts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Process all available events and return alerts for products that reached a record low price."""
    warehouse = Warehouse(spark, warehouse_dir)
    run_available_now(watch_prices(stream_events(spark, data_dir), warehouse))
    return read_price_alerts(warehouse)
