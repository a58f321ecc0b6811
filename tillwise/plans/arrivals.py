"""Incremental aggregation by arrival, not event time, so tables stay exact however late events arrive.

Each table's checkpoint is committed atomically with its aggregates, so an interrupted or repeated run never
double-counts. A stored event table is tracked by version, so its rows may be received in any order. Plain Parquet files
are unversioned and are tracked by ``received_at`` alone, which requires their rows to appear in that order.
"""

from __future__ import annotations

import json
from datetime import datetime
from functools import reduce
from math import inf

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, lit, unix_micros

from tillwise.functions.measures import is_event_type, sum_columns
from tillwise.functions.money import convert_cents_to_currency, line_cents
from tillwise.functions.utc import from_micros, to_micros, utc_hour
from tillwise.plans.kpis import conversion_rate, sales_aggregates
from tillwise.plans.replay import DEFAULT_CUTOFFS, Cutoffs, iter_scheduled_runs
from tillwise.plans.revenue import hourly_revenue_table
from tillwise.schemas import PURCHASE, VIEW
from tillwise.sources.inputs import event_table, read_events
from tillwise.sources.merges import merge_aggregates, consolidate, filter_new_rows
from tillwise.sources.scratch import materialize, scratch_scope
from tillwise.sources.warehouse import WriteStep, Table, Warehouse

_ORDER_KEYS = ["product_id", "session_id"]


def _get_event_source(spark: SparkSession, data_dir: str) -> Table | DataFrame:
    table = event_table(Warehouse(spark, data_dir))
    return table if table.exists() else read_events(spark, data_dir)


def _filter_received_between(events: DataFrame, start: float, end: float) -> DataFrame:
    """Filter to events received in ``[start, end)``, in epoch microseconds. Both bounds are pushed down to the scan."""
    if start >= end:
        return events.limit(0)
    events = (
        events
        if start == -inf
        else events.where(col("received_at") >= from_micros(start))
    )
    return events if end == inf else events.where(col("received_at") < from_micros(end))


def read_unprocessed_events(
    source: Table | DataFrame, target: Table, cutoff: datetime | None
) -> tuple[DataFrame, WriteStep]:
    """Return the unprocessed events received before the cutoff, and the write step to commit them to ``target`` with.

    The step's note holds the checkpoint: for each range of source versions, its last version and its high-water mark.
    """
    last_step = target.last_step("arrivals")
    checkpoint, end = json.loads(last_step.note or "[]"), (
        inf if cutoff is None else to_micros(cutoff)
    )
    if isinstance(source, Table):
        version = source.version()
        start_versions = [0, *(end_version for end_version, _ in checkpoint)]
        ranges = [*checkpoint, (version, -inf)]
        batches = [
            _filter_received_between(
                source.read_appended(start_version, end_version), high_water_mark, end
            )
            for start_version, (end_version, high_water_mark) in zip(
                start_versions, ranges, strict=True
            )
            if high_water_mark < end
        ]
        new_events = reduce(DataFrame.union, batches)
        checkpoint = [
            *(entry for entry in checkpoint if entry[1] > end),
            (version, end),
        ]
    else:
        new_events = _filter_received_between(
            source, checkpoint[-1][1] if checkpoint else -inf, end
        )
        max_received_at = new_events.agg(unix_micros(F.max("received_at"))).first()[0]
        checkpoint = (
            checkpoint if max_received_at is None else [(0, max_received_at + 1)]
        )
    return new_events, WriteStep(
        last_step.writer, last_step.number + 1, json.dumps(checkpoint)
    )


def update_affected_hours(
    source: Table | DataFrame, table: Table, run: int, cutoff: datetime | None = None
) -> None:
    """Merge newly received purchases into their event-time hours, however old, without rereading processed events."""
    new_events, step = read_unprocessed_events(source, table, cutoff)
    increments = (
        new_events.where(is_event_type(PURCHASE))
        .groupBy(utc_hour().alias("sale_hour"))
        .agg(
            F.sum(line_cents()).alias("total_revenue_cents"),
            count("*").alias("purchases"),
        )
        .withColumns({"first_run": lit(run), "last_run": lit(run)})
    )
    run_aggs = [
        F.min("first_run").alias("first_run"),
        F.max("last_run").alias("last_run"),
    ]
    merge_aggregates(
        table,
        increments,
        ["sale_hour"],
        [*sum_columns("total_revenue_cents", "purchases"), *run_aggs],
        step,
    )


def hourly_revenue_restatement(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoffs: Cutoffs = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Update hourly revenue incrementally, reading only new events while always matching a full rebuild.

    Returns the table after a run at each cutoff, with the first and the last run that changed each hour.
    """
    table = hourly_revenue_table(
        Warehouse(spark, warehouse_dir), "hourly_revenue_restated"
    )
    for run in iter_scheduled_runs(table, "arrivals", cutoffs):
        update_affected_hours(
            _get_event_source(spark, data_dir), table, run.step.number, run.cutoff
        )
    return convert_cents_to_currency(table.read())


def upsert_product_kpis(
    source: Table | DataFrame,
    kpi_table: Table,
    order_ledger: Table,
    run: int,
    cutoff: datetime | None = None,
) -> None:
    """Merge newly received views and purchases into the stored lifetime KPIs per product.

    Distinct counts are not additive, so ``order_ledger`` records each (product, session) order with the write step
    that counted it. Ledger rows written by an interrupted run are rolled back by the next run.
    """
    new_events, step = read_unprocessed_events(source, kpi_table, cutoff)
    new_events = new_events.where(
        is_event_type(VIEW, PURCHASE) & isnotnull("product_id")
    )
    ledger_step = WriteStep(step.writer, step.number)
    if was_interrupted := order_ledger.has_taken(ledger_step):
        order_ledger.replace(order_ledger.read().where(col("step") < step.number))

    additive_cols = [
        "total_revenue_cents",
        "units_sold",
        "purchases",
        "views",
        "orders",
    ]
    with scratch_scope(kpi_table.spark):
        orders = (
            new_events.where(is_event_type(PURCHASE) & isnotnull("session_id"))
            .select(*_ORDER_KEYS)
            .distinct()
        )
        new_orders = materialize(filter_new_rows(order_ledger, orders, _ORDER_KEYS))
        order_ledger.append(
            new_orders.withColumn("step", lit(step.number)),
            None if was_interrupted else ledger_step,
        )
        increments = (
            new_events.groupBy("product_id")
            .agg(*sales_aggregates())
            .drop("orders")
            .join(
                new_orders.groupBy("product_id").agg(count("*").alias("orders")),
                "product_id",
                "left",
            )
            .fillna({"orders": 0})
            .select("product_id", *additive_cols, lit(run).alias("last_run"))
        )
        merge_aggregates(
            kpi_table,
            increments,
            ["product_id"],
            [*sum_columns(*additive_cols), F.max("last_run").alias("last_run")],
            step,
        )
    consolidate(order_ledger)


def product_kpis_merge(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoffs: Cutoffs = DEFAULT_CUTOFFS,
    ledger_buckets: int = 16,
) -> DataFrame:
    """Update lifetime sales, orders and views per product without rereading processed events.

    Returns the KPIs after a run at each cutoff, for every product viewed or bought, listed in the catalogue or not.
    A run reads only the order ledger buckets that its orders fall into.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    kpi_table = warehouse.table("product_figures")
    order_ledger = warehouse.keyed_table("product_orders", _ORDER_KEYS, ledger_buckets)
    for run in iter_scheduled_runs(kpi_table, "arrivals", cutoffs):
        upsert_product_kpis(
            _get_event_source(spark, data_dir),
            kpi_table,
            order_ledger,
            run.step.number,
            run.cutoff,
        )
    return convert_cents_to_currency(kpi_table.read()).select(
        "product_id",
        "total_revenue",
        "units_sold",
        expr("orders as number_of_orders"),
        expr("views as number_of_views"),
        conversion_rate(),
        "last_run",
    )
