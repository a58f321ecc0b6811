"""Jobs that bootstrap a warehouse from multiple raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from tillwise.functions.measures import sum_or_zero
from tillwise.functions.money import convert_cents_to_currency, line_cents
from tillwise.functions.utc import utc_date
from tillwise.ingest.catalog import catalog_feed, load_catalog
from tillwise.ingest.events import history_feed, load_history
from tillwise.plans.refresh import REPORT_TOTALS, compute_control_totals, run_models
from tillwise.schemas import EVENTS
from tillwise.sources.inputs import (
    create_source_tables,
    event_table,
    product_table,
    stream_event_messages,
)
from tillwise.sources.warehouse import Warehouse
from tillwise.streaming.events import ingest_messages
from tillwise.streaming.runner import run_available_now

_SOURCE_TOTALS = {"products": "regular_price", "live_events": "sale_price"}


def raw_files_to_reports(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the warehouse end to end, from the three raw feeds to the report tables.

    Returns the control totals of its seven tables. Reruns, including after an interruption, load only new files and
    resume the stream from its checkpoint.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    create_source_tables(warehouse)
    load_catalog(catalog_feed(data_dir), warehouse)
    load_history(history_feed(data_dir), warehouse)
    run_available_now(
        ingest_messages(stream_event_messages(spark, data_dir), warehouse)
    )
    run_models(
        event_table(warehouse).read(),
        product_table(warehouse).read(),
        warehouse,
        full_refresh=True,
    )
    return compute_control_totals(
        warehouse, {**_SOURCE_TOTALS, **REPORT_TOTALS}, "table_name"
    )


def backfill_during_ingest(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill historical events while a streaming query writes live messages to the same table.

    Returns the row count, distinct event count and total value per day and event type after both writers finish.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    event_table(warehouse).create(EVENTS)
    ingest_query = ingest_messages(
        stream_event_messages(spark, data_dir), warehouse
    ).start()
    try:
        load_history(history_feed(data_dir), warehouse)
        ingest_query.processAllAvailable()
    finally:
        ingest_query.stop()
    return convert_cents_to_currency(
        event_table(warehouse)
        .read()
        .groupBy(utc_date().alias("event_date"), "event_type")
        .agg(
            count("*").alias("row_count"),
            count_distinct("event_id").alias("distinct_events"),
            sum_or_zero(line_cents()).alias("total_value_cents"),
        )
    )
