"""Incremental updates of the revenue tables by event time, starting from the latest stored period.

The high-water mark strategy reads only events after that period, so it misses late-arriving events. The lookback
strategy also recomputes the preceding days, so it misses only late events that fall outside the lookback window.
:mod:`tillwise.plans.arrivals` handles arbitrarily late events.

Each ``update_*`` function performs one run over the events visible to it. The entry points replay a schedule of runs.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from tillwise.functions.utc import from_micros, start_of_day, utc_date
from tillwise.plans.replay import DEFAULT_CUTOFFS, Cutoffs, iter_scheduled_runs
from tillwise.plans.revenue import (
    daily_revenue_table,
    hourly_revenue_table,
    revenue_by_day,
    revenue_by_hour,
)
from tillwise.sources.inputs import read_events, filter_events_since
from tillwise.sources.merges import upsert
from tillwise.sources.warehouse import WriteStep, Table, Warehouse


def _get_high_water_mark(table: Table, key: Column) -> date | int | None:
    """Return the maximum stored key, or None if the table is empty.

    Collecting it as a literal allows predicate pushdown into the events scan.
    """
    return table.read(table.partitions()[-1:]).agg(F.max(key)).first()[0]


def update_daily_revenue(
    events: DataFrame,
    table: Table,
    full_refresh: bool = False,
    step: WriteStep | None = None,
) -> None:
    """Insert revenue for the days after the latest stored date.

    Stored days are never updated, even if they were incomplete, and an empty table stays empty until a full refresh.
    """
    if full_refresh or not table.exists():
        table.replace(revenue_by_day(events), step)
    elif (latest_day := _get_high_water_mark(table, col("sale_date"))) is not None:
        new_events = filter_events_since(
            events, start_of_day(latest_day + timedelta(days=1))
        )
        upsert(table, revenue_by_day(new_events), ["sale_date"], step)


def update_hourly_revenue(
    events: DataFrame,
    table: Table,
    full_refresh: bool = False,
    step: WriteStep | None = None,
) -> None:
    """Upsert hourly totals for purchases with a timestamp strictly after the start of the latest stored hour.

    That hour is therefore recomputed without any events that fall exactly on its start. Pass ``step`` to identify
    the run and make retries idempotent.
    """
    if full_refresh or not table.exists():
        table.replace(revenue_by_hour(events), step)
    elif (
        latest_hour := _get_high_water_mark(table, unix_micros("sale_hour"))
    ) is not None:
        new_events = filter_events_since(events, from_micros(latest_hour + 1))
        upsert(table, revenue_by_hour(new_events), ["sale_hour"], step)


def _replay_daily_revenue(
    events: DataFrame, warehouse: Warehouse, cutoffs: Cutoffs, full_refresh: bool
) -> DataFrame:
    table = daily_revenue_table(warehouse)
    for run in iter_scheduled_runs(
        table, "incremental", cutoffs, full_refresh=full_refresh
    ):
        update_daily_revenue(run.sees(events), table, full_refresh)
    return table.read()


def daily_revenue_incremental(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoffs: Cutoffs = DEFAULT_CUTOFFS,
    full_refresh: bool = False,
) -> DataFrame:
    """Incrementally update daily revenue using a high-water mark, the cheapest strategy.

    Runs once per cutoff and returns the resulting table. See :func:`update_daily_revenue` for limitations.
    """
    events = read_events(spark, data_dir)
    return _replay_daily_revenue(
        events, Warehouse(spark, warehouse_dir), cutoffs, full_refresh
    ).drop("purchases")


def hourly_revenue_incremental(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoffs: Cutoffs = DEFAULT_CUTOFFS,
    full_refresh: bool = False,
    run_id: str | None = None,
) -> DataFrame:
    """Incrementally update hourly revenue using a high-water mark, recomputing the latest stored hour.

    Runs once per cutoff and returns the resulting table. See :func:`update_hourly_revenue` for limitations.
    Retries of completed runs are skipped; see :func:`tillwise.plans.replay.iter_scheduled_runs` for what counts as one.
    """
    table = hourly_revenue_table(Warehouse(spark, warehouse_dir))
    for run in iter_scheduled_runs(table, "incremental", cutoffs, run_id, full_refresh):
        update_hourly_revenue(
            run.sees(read_events(spark, data_dir)), table, full_refresh, run.step
        )
    return table.read().drop("purchases")


def audit_drift(stored_revenue: DataFrame, events: DataFrame) -> DataFrame:
    """Return the days for which the stored daily revenue counts fewer purchases than the source events."""
    stored_totals = stored_revenue.selectExpr(
        "sale_date", "total_revenue as stored_revenue", "purchases as taken"
    )
    return (
        revenue_by_day(events)
        .join(stored_totals, "sale_date", "left")
        .selectExpr(
            "sale_date",
            "if(taken is null, 'missing', 'stale') as status",
            "purchases - coalesce(taken, 0) as missed_purchases",
            "stored_revenue",
            "total_revenue as full_revenue",
        )
        .where("missed_purchases > 0")
    )


def incremental_drift_audit(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoffs: Cutoffs = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Report the days on which the high-water mark load missed purchases, to show when a full refresh is needed.

    Each day is marked ``missing`` or ``stale`` and includes both its stored and its fully recomputed revenue.
    """
    events = read_events(spark, data_dir)
    stored_revenue = _replay_daily_revenue(
        events, Warehouse(spark, warehouse_dir), cutoffs, full_refresh=False
    )
    return audit_drift(stored_revenue, events)


def _filter_to_lookback(
    events: DataFrame, table: Table, date_col: Column, lookback_days: int
) -> DataFrame:
    """Filter to events starting ``lookback_days`` before the latest stored date.

    Returns all events if the table is missing or empty.
    """
    if (
        table.exists()
        and (latest_day := _get_high_water_mark(table, date_col)) is not None
    ):
        return filter_events_since(
            events, start_of_day(latest_day - timedelta(days=lookback_days))
        )
    return events


def update_recent_days(
    events: DataFrame,
    table: Table,
    lookback_days: int = 3,
    run: int | None = None,
    step: WriteStep | None = None,
) -> None:
    """Recompute and upsert daily revenue, starting ``lookback_days`` before the latest stored date.

    If given, ``run`` is stored in the ``last_run`` column.
    """
    daily_revenue = revenue_by_day(
        _filter_to_lookback(events, table, col("sale_date"), lookback_days)
    )
    upsert(
        table,
        (
            daily_revenue
            if run is None
            else daily_revenue.withColumn("last_run", lit(run))
        ),
        ["sale_date"],
        step,
    )


def update_recent_hours(
    events: DataFrame,
    table: Table,
    lookback_days: int = 3,
    step: WriteStep | None = None,
) -> None:
    """Recompute and upsert hourly revenue, starting ``lookback_days`` before the latest stored date."""
    hourly_revenue = revenue_by_hour(
        _filter_to_lookback(events, table, utc_date("sale_hour"), lookback_days)
    )
    upsert(table, hourly_revenue, ["sale_hour"], step)


def daily_revenue_lookback(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoffs: Cutoffs = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Incrementally update daily revenue with a three-day lookback to capture late-arriving purchases.

    Runs once per cutoff and returns the resulting table, with the number of the run that last computed each day.
    """
    table = daily_revenue_table(
        Warehouse(spark, warehouse_dir), "daily_revenue_lookback"
    )
    for run in iter_scheduled_runs(table, "lookback", cutoffs):
        update_recent_days(
            run.sees(read_events(spark, data_dir)),
            table,
            run=run.step.number,
            step=run.step,
        )
    return table.read().drop("purchases")


def hourly_revenue_lookback(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoffs: Cutoffs = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Incrementally update hourly revenue with a three-day lookback to capture late-arriving purchases.

    Runs once per cutoff and returns the resulting table.
    """
    table = hourly_revenue_table(
        Warehouse(spark, warehouse_dir), "hourly_revenue_lookback"
    )
    for run in iter_scheduled_runs(table, "lookback", cutoffs):
        update_recent_hours(
            run.sees(read_events(spark, data_dir)), table, step=run.step
        )
    return table.read().drop("purchases")
