"""Load, merge, compact and export the event history."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    count_if,
    current_timestamp,
    expr,
    from_json,
    lit,
    min_by,
    struct,
    zeroifnull,
)

from tillwise.functions.measures import is_event_type, sum_or_zero
from tillwise.functions.money import convert_cents_to_currency, line_cents
from tillwise.functions.utc import utc_date
from tillwise.ingest.loads import Feed, pending_loads, table_feed
from tillwise.ingest.quarantine import append_events, quarantine_invalid_records
from tillwise.operators.grouping import aggregate_by
from tillwise.operators.joins import lookup_join
from tillwise.schemas import BACKFILL_LINES, EVENTS, PURCHASE, WIRE_EVENT
from tillwise.session import advisory_task_bytes
from tillwise.sources.event_json import JSON_LINES, decode_events, encode_event
from tillwise.sources.exports import export
from tillwise.sources.inputs import (
    event_table,
    read_backfill_lines,
    read_event_messages,
    read_events,
)
from tillwise.sources.merges import anti_join_existing
from tillwise.sources.scratch import materialize_with_metrics, scratch_scope
from tillwise.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

# Estimated in-memory size of an event: 8 bytes per column, plus Spark's default estimate of 20 bytes per string.
_EVENT_BYTES = 200
# A sketch of this size detects any timestamp that accounts for more than about 0.33% of a day's rows.
_MAX_TRACKED_TIMESTAMPS = 1000


def history_feed(data_dir: str) -> Feed:
    """Return the feed of backfill files in a data directory."""
    return table_feed(data_dir, "backfill_lines", BACKFILL_LINES)


def _rejects_table(warehouse: Warehouse) -> Table:
    return warehouse.table("rejected_event_lines")


def load_history(feed: Feed, warehouse: Warehouse) -> int:
    """Append valid events from unprocessed files, with ``received_at`` set to now, and return the number loaded."""
    table, loaded_count = event_table(warehouse), 0
    table.create(EVENTS)
    for lines, step in pending_loads(feed, table):
        loaded_count += append_events(
            lines, "line", current_timestamp(), table, _rejects_table(warehouse), step
        )
    log.info("loaded %d events into %s", loaded_count, table.path)
    return loaded_count


def event_backfill_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Atomically backfill the event table from JSON history files.

    Returns the table's events, including duplicates. Invalid lines are quarantined in ``rejected_event_lines``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    load_history(history_feed(data_dir), warehouse)
    return event_table(warehouse).read().select(*WIRE_EVENT.names)


def merge_history(feed: Feed, warehouse: Warehouse) -> int:
    """Insert the first valid line for each new event id in unprocessed files and return the number inserted.

    An incoming line may differ from the existing event with the same id, so ids are checked against all dates.
    """
    table, inserted_count = event_table(warehouse), 0
    first_line = min_by(struct(*WIRE_EVENT.names), "line_id").alias("event")
    for lines, step in pending_loads(feed, table):
        with scratch_scope(warehouse.spark):
            valid = quarantine_invalid_records(
                lines, "line", decode_events, _rejects_table(warehouse), step
            )
            new_events = anti_join_existing(table.read(), valid, ["event_id"])
            events = aggregate_by(new_events, ["event_id"], first_line).select(
                "event.*"
            )
            inserted_count += table.append(
                events.withColumn("received_at", current_timestamp()), step
            ).rows
    log.info("inserted %d events into %s", inserted_count, table.path)
    return inserted_count


def backfill_merge_new_events(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge an overlapping backfill into the event table, inserting only new events.

    A missing event table is initialized from the data directory. Returns the existing row count, inserted row count
    and post-merge revenue for each day.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    table = event_table(warehouse)
    existing = (
        table.read()
        if table.exists()
        else read_events(spark, data_dir).select(*EVENTS.names)
    )
    if not table.exists():
        table.replace(existing)
    merge_history(history_feed(data_dir), warehouse)

    day = utc_date().alias("event_date")
    revenue = sum_or_zero(line_cents(), is_event_type(PURCHASE)).alias(
        "total_revenue_cents"
    )
    return convert_cents_to_currency(
        table.read()
        .groupBy(day)
        .agg(count("*").alias("merged_rows"), revenue)
        .join(
            existing.groupBy(day).agg(count("*").alias("stored_rows")),
            "event_date",
            "left",
        )
        .fillna({"stored_rows": 0})
        .selectExpr(
            "event_date",
            "stored_rows",
            "merged_rows - stored_rows as inserted_rows",
            "total_revenue_cents",
        )
    )


def deduplicate_deliveries(events: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate events, keeping the earliest ``received_at`` and counting ``deliveries``.

    Duplicates are partially aggregated before the shuffle. ``extra_keys`` are additional grouping columns that must
    match across duplicates. No shuffle is needed if the events are already partitioned by them.
    """
    first_received = F.min("received_at").alias("received_at")
    return events.groupBy(*WIRE_EVENT.names, *extra_keys).agg(
        first_received, count("*").alias("deliveries")
    )


def _plan_daily_partitions(events: DataFrame) -> DataFrame:
    """Compute the partition count (``tasks``) and starting partition id (``first_task``) for each ``day``.

    A day is marked as skewed (``is_crowded``) and gets no partitions if one timestamp exceeds the target rows per task.
    """
    rows_per_task = max(advisory_task_bytes(events.sparkSession) // _EVENT_BYTES, 1)
    max_rows_per_timestamp = expr(
        f"get(approx_top_k(unix_micros(event_timestamp), 1, {_MAX_TRACKED_TIMESTAMPS}), 0).count"
    )
    return (
        events.groupBy(utc_date().alias("day"))
        .agg(
            count("*").alias("rows"),
            (zeroifnull(max_rows_per_timestamp) > rows_per_task).alias("is_crowded"),
        )
        .selectExpr(
            "day",
            "is_crowded",
            f"if(is_crowded, 0, ceil(rows / {rows_per_task})) as tasks",
        )
        .withColumn("first_task", expr("sum(tasks) over (order by day) - tasks"))
    )


def _deduplicate_and_partition_by_day(events: DataFrame) -> DataFrame:
    """Deduplicate events and partition them by day so that they can be written without another shuffle.

    Duplicates share a day and id, so one shuffle both co-locates them and partitions by day. A skewed day may have too
    many duplicates of one event for a single task, so it is deduplicated first and rebalanced in a second shuffle.
    """
    partition_plan, metrics = materialize_with_metrics(
        _plan_daily_partitions(events),
        all_tasks=F.sum("tasks"),
        crowded_days=count_if("is_crowded"),
    )
    # The plan has one row per day, so it is small enough to broadcast.
    with_plan = lookup_join(
        events.select(*EVENTS.names, utc_date().alias("day")),
        broadcast(partition_plan),
        ["day"],
    )
    partition_id = expr(
        "int(first_task + pmod(xxhash64(event_id, event_timestamp), tasks))"
    )
    partitioned = (
        with_plan.where("not is_crowded")
        .withColumn("task", partition_id)
        .repartitionById(metrics["all_tasks"] or 1, "task")
    )
    deduplicated = deduplicate_deliveries(partitioned, "task").drop("task")
    if not metrics["crowded_days"]:
        return deduplicated
    skewed = deduplicate_deliveries(with_plan.where("is_crowded"), "day")
    return deduplicated.unionByName(skewed.hint("rebalance", "day").drop("day"))


def compact_events(events: DataFrame, target: Table) -> DataFrame:
    """Overwrite the affected date partitions with deduplicated events and return daily statistics read from them."""
    write_result = target.replace_partitions(
        _deduplicate_and_partition_by_day(events), rebalance=False
    )
    return convert_cents_to_currency(
        target.read(write_result.partitions)
        .groupBy(utc_date().alias("event_date"))
        .agg(
            F.sum("deliveries").alias("rows_in"),
            count("*").alias("rows_out"),
            expr("count_if(deliveries > 1) as repeated_events"),
            sum_or_zero(
                line_cents() * expr("deliveries - 1"), is_event_type(PURCHASE)
            ).alias("removed_revenue_cents"),
        )
    )


def event_dedup_compaction(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate events into the date-partitioned ``compacted_events`` table.

    Returns each day's input and output row counts, number of duplicated events and revenue from removed duplicates.
    """
    target = Warehouse(spark, warehouse_dir).table(
        "compacted_events", partition_by=utc_date()
    )
    return compact_events(read_events(spark, data_dir), target)


def event_json_export(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export events as newline-delimited JSON that can be reloaded or replayed to a topic.

    Overwrites the previous export in ``exports/events``. Returns the lines read back from the export as ``payload``,
    with the number of keys in each. Null fields are omitted.
    """
    path = Warehouse(spark, warehouse_dir).export_path("events")
    exported_count = export(
        {path: read_events(spark, data_dir).select(encode_event())}, JSON_LINES
    )
    log.info("exported %d events to %s", exported_count, path)
    # By default the parser rejects lines containing a string longer than 20 million characters.
    fields = from_json("value", "map<string, string>", {"maxStringLen": str(2**31 - 1)})
    lines = JSON_LINES.read(spark, path).withColumn("fields", fields)
    return lines.selectExpr(
        "fields['event_id'] as event_id",
        "value as payload",
        "size(fields) as field_count",
    )


def count_validation_outcomes(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count valid rows and rejected rows by reason for each feed. Each feed must have a single string column."""
    labelled = [
        feed.toDF("text").withColumn("feed", lit(name)) for name, feed in feeds.items()
    ]
    return (
        decode_events(reduce(DataFrame.union, labelled), "text")
        .groupBy("feed", expr("coalesce(reject_reason, 'valid') as outcome"))
        .agg(count("*").alias("row_count"))
        .withColumn(
            "share", expr("row_count / sum(row_count) over (partition by feed)")
        )
    )


def feed_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate both JSON feeds in a dry run and report rejections by reason.

    Returns one row per feed and outcome, with its share of the feed. Nothing is written.
    """
    return count_validation_outcomes(
        {
            "backfill": read_backfill_lines(spark, data_dir).select("line"),
            "stream": read_event_messages(spark, data_dir).select("payload"),
        }
    )
