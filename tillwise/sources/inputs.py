"""Readers for the input tables in a data directory, each with an explicit schema.

A table ``name`` is the Parquet file or directory ``name.parquet``. The two source tables, ``live_events`` and
``products``, may also be warehouse tables, so a warehouse populated by the ingest jobs can be used as a data directory.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tillwise import schemas
from tillwise.functions.utc import start_of_day, utc_date
from tillwise.sources.warehouse import PARTITION_DATE, Table, Warehouse

# Session config for the maximum input size of a micro-batch. A batch always includes at least one file.
BATCH_BYTES_SETTING = "spark.tillwise.stream.maxBytesPerBatch"
_DEFAULT_BATCH_BYTES = str(256 * 2**30)

# The source of a streaming job: a streaming DataFrame, or a warehouse table whose appends are read incrementally.
Stream = DataFrame | Table


def event_table(warehouse: Warehouse) -> Table:
    """Return the warehouse's raw event table, partitioned by event date."""
    return warehouse.table("live_events", partition_by=utc_date())


def product_table(warehouse: Warehouse) -> Table:
    """Return the warehouse's product catalog table."""
    return warehouse.table("products")


def create_source_tables(warehouse: Warehouse) -> None:
    """Create the event and the product table, empty, where they are missing. They refuse rows of other types."""
    event_table(warehouse).create(schemas.EVENTS)
    product_table(warehouse).create(schemas.PRODUCTS)


def _read_parquet(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")


def _stream_parquet(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, _DEFAULT_BATCH_BYTES)
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup="true", maxBytesPerTrigger=batch_bytes
    )
    # The file stream source rejects a plain path to a single file, but accepts a glob matching a file or directory.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read shopper events, one row per delivery. Redelivered events appear as duplicates."""
    table = event_table(Warehouse(spark, data_dir))
    return (
        table.read(with_date=True)
        if table.exists()
        else _read_parquet(spark, data_dir, "live_events", schemas.EVENTS)
    )


def filter_events_since(events: DataFrame, start: datetime) -> DataFrame:
    """Filter to events at or after ``start``, pruning earlier partitions if the input is partitioned by date."""
    if PARTITION_DATE in events.columns:
        events = events.where(col(PARTITION_DATE) >= start.astimezone(UTC).date())
    return events.where(col("event_timestamp") >= start)


def filter_events_in_date_ranges(
    events: DataFrame, date_ranges: Iterable[tuple[date | None, date | None]]
) -> DataFrame:
    """Filter to events in any of the inclusive date ranges, with predicate pushdown. A None bound is open-ended."""

    def build_range_predicate(start_date: date | None, end_date: date | None) -> Column:
        time_filters = [lit(True)]
        partition_filters = []
        if start_date is not None and start_date > date.min:
            time_filters.append(col("event_timestamp") >= start_of_day(start_date))
            partition_filters.append(col(PARTITION_DATE) >= start_date)
        if end_date is not None and end_date < date.max:
            time_filters.append(
                col("event_timestamp") < start_of_day(end_date + timedelta(days=1))
            )
            partition_filters.append(col(PARTITION_DATE) <= end_date)
        return reduce(
            and_,
            (
                time_filters + partition_filters
                if PARTITION_DATE in events.columns
                else time_filters
            ),
        )

    return events.where(
        reduce(
            or_, [build_range_predicate(*bounds) for bounds in date_ranges], lit(False)
        )
    )


def read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the product catalog. A product ID may have multiple, possibly conflicting, rows."""
    table = product_table(Warehouse(spark, data_dir))
    return (
        table.read()
        if table.exists()
        else _read_parquet(spark, data_dir, "products", schemas.PRODUCTS)
    )


def read_discount_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the promotion calendar. Date ranges are inclusive, and a null category means a storewide promotion."""
    return _read_parquet(spark, data_dir, "discount_periods", schemas.DISCOUNT_PERIODS)


def read_list_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read list price history. Date ranges are inclusive and may overlap for a product; a null end is open-ended."""
    return _read_parquet(spark, data_dir, "list_prices", schemas.LIST_PRICES)


def read_event_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw messages from the live topic."""
    return _read_parquet(spark, data_dir, "event_messages", schemas.EVENT_MESSAGES)


def read_backfill_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of the newline-delimited JSON backfill."""
    return _read_parquet(spark, data_dir, "backfill_lines", schemas.BACKFILL_LINES)


def read_catalog_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of the catalog's CSV exports."""
    return _read_parquet(spark, data_dir, "catalog_lines", schemas.CATALOG_LINES)


def stream_events(spark: SparkSession, data_dir: str) -> Stream:
    """Return the warehouse's event table if it exists, otherwise a stream of the event files in arrival order."""
    table = event_table(Warehouse(spark, data_dir))
    return (
        table
        if table.exists()
        else _stream_parquet(spark, data_dir, "live_events", schemas.EVENTS)
    )


def stream_event_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the message files in arrival order."""
    return _stream_parquet(spark, data_dir, "event_messages", schemas.EVENT_MESSAGES)
