"""Readers for raw feeds: CSV files, newline-delimited JSON files and a Kafka topic.

Each reader returns the columns of the corresponding input table with the payload unparsed, so that the ingest jobs
validate and quarantine every feed in the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    monotonically_increasing_id,
    struct,
    to_csv,
)

from tillwise.functions.utc import utc_date
from tillwise.schemas import PRODUCTS
from tillwise.sources.catalog_csv import DIALECT, RAW_CSV_SCHEMA
from tillwise.sources.event_json import encode_event

_MAX_TOPIC_PARTITIONS = 2**16


def read_csv_exports(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read catalog CSV files with headers as ``catalog_lines``. The export date is the file's modification date.

    ``line_id`` is monotonic only within a file, and ``_export`` orders same-day files by modification time and name.
    Quoted fields may contain line breaks, so files are not splittable and large exports should use multiple files.
    """
    options = {
        **DIALECT,
        "header": "true",
        "multiLine": "true",
        "columnNameOfCorruptRecord": "_malformed",
    }
    records = spark.read.options(**options).csv(
        path, f"{RAW_CSV_SCHEMA}, _malformed string", enforceSchema=False
    )
    return records.select(
        monotonically_increasing_id().alias("line_id"),
        "_metadata.file_name",
        utc_date("_metadata.file_modification_time").alias("exported_on"),
        coalesce("_malformed", to_csv(struct(*PRODUCTS.names), DIALECT)).alias("line"),
        expr(
            "struct(_metadata.file_modification_time as at, _metadata.file_name as name) as _export"
        ),
    )


def read_history_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read newline-delimited JSON files, optionally compressed, as ``backfill_lines``."""
    lines = spark.read.text(path)
    return lines.selectExpr(
        "monotonically_increasing_id() as line_id",
        "_metadata.file_name",
        "value as line",
    )


def stream_message_files(spark: SparkSession, path: str) -> DataFrame:
    """Stream newline-delimited JSON files from a directory as ``event_messages``."""
    return spark.readStream.text(path).selectExpr(
        "xxhash64(_metadata.file_name, value) as message_id",
        "_metadata.file_modification_time as publish_time",
        "value as payload",
    )


def stream_kafka_topic(
    spark: SparkSession, bootstrap_servers: str, topic: str
) -> DataFrame:
    """Stream a topic from its earliest offsets as ``event_messages``. Requires Spark's Kafka connector."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
    }
    return from_kafka_records(
        spark.readStream.format("kafka").options(**options).load()
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to ``event_messages``. A null value becomes an empty payload."""
    return records.selectExpr(
        f"offset * {_MAX_TOPIC_PARTITIONS} + partition as message_id",
        "timestamp as publish_time",
        "coalesce(string(value), '') as payload",
    )


def to_kafka_records(events: DataFrame) -> DataFrame:
    """Convert events to Kafka sink records for publishing or replay, keyed by ``event_id`` to avoid partition skew."""
    return events.select(col("event_id").alias("key"), encode_event().alias("value"))
