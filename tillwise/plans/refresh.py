"""Transformation pipeline that builds the five report tables from the two source tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tillwise.functions.measures import sum_or_zero
from tillwise.plans.health import compute_health_scores
from tillwise.plans.incremental import (
    update_daily_revenue,
    update_hourly_revenue,
    update_recent_days,
    update_recent_hours,
)
from tillwise.plans.kpis import compute_kpis
from tillwise.plans.replay import (
    DEFAULT_CUTOFFS,
    Cutoffs,
    filter_received_before,
    iter_scheduled_runs,
)
from tillwise.plans.revenue import (
    daily_revenue_table,
    roll_up_hourly_to_daily,
    hourly_revenue_table,
)
from tillwise.plans.trending import count_daily_views, score_trends
from tillwise.sources.exports import export
from tillwise.sources.inputs import read_events, read_products
from tillwise.sources.scratch import materialize, scratch_scope
from tillwise.sources.warehouse import WriteStep, Warehouse

# Maps each report table to the column summed for its control total.
REPORT_TOTALS = {
    "daily_revenue": "total_revenue",
    "hourly_revenue": "total_revenue",
    "product_kpis": "total_revenue",
    "product_health_score": "health_score",
    "trending_score": "trending_score",
}

# Count columns stored in the report tables only for downstream jobs.
_INTERMEDIATE_COLUMNS = ("purchases", "returns")


def run_models(
    events: DataFrame,
    products: DataFrame,
    warehouse: Warehouse,
    full_refresh: bool = False,
    step: WriteStep | None = None,
    lookback_days: int | None = None,
) -> None:
    """One run: update both revenue tables and rebuild the three product tables.

    Revenue is updated from its high-water mark, with a lookback if ``lookback_days`` is given, or from all history
    with ``full_refresh``.

    Models that don't depend on each other run side by side. One that fails keeps its earlier table and skips its
    dependents; the others finish, and the failures are raised together. Calling again with the same ``step``, whose
    number rises from run to run, builds only the tables that are still missing from it.
    """

    def rebuild_table(name: str, build: Callable[[], DataFrame]) -> None:
        table = warehouse.table(name)
        if not table.has_taken(step):
            with scratch_scope(warehouse.spark):
                table.replace(build(), step)

    def rebuild_kpis_and_health() -> None:
        rebuild_table("product_kpis", lambda: compute_kpis(events, products))
        rebuild_table(
            "product_health_score",
            lambda: compute_health_scores(warehouse.table("product_kpis").read()),
        )

    def rebuild_revenue() -> None:
        update_hourly_revenue(events, hourly_table, True, step)
        daily_table.replace(roll_up_hourly_to_daily(hourly_table.read()), step)

    tasks = [
        rebuild_kpis_and_health,
        lambda: rebuild_table(
            "trending_score", lambda: score_trends(count_daily_views(events), products)
        ),
    ]
    daily_table = daily_revenue_table(warehouse)
    hourly_table = hourly_revenue_table(warehouse)
    if full_refresh:
        tasks.append(rebuild_revenue)
    elif lookback_days is None:
        tasks.append(lambda: update_daily_revenue(events, daily_table, step=step))
        tasks.append(lambda: update_hourly_revenue(events, hourly_table, step=step))
    else:
        tasks.append(lambda: update_recent_days(events, daily_table, lookback_days))
        tasks.append(lambda: update_recent_hours(events, hourly_table, lookback_days))

    with ThreadPoolExecutor(len(tasks)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(warehouse.spark)(task))
            for task in tasks
        ]
    if failures := [future.exception() for future in futures if future.exception()]:
        raise ExceptionGroup("some report tables were not updated", failures)


def compute_control_totals(
    warehouse: Warehouse,
    total_columns: Mapping[str, str] = REPORT_TOTALS,
    label_column: str = "model",
) -> DataFrame:
    """Return one row per stored table with its name (in ``label_column``), current row count and control total."""
    return _aggregate_control_totals(
        lambda name: warehouse.table(name).read(), total_columns, label_column
    )


def _aggregate_control_totals(
    read_table: Callable[[str], DataFrame],
    total_columns: Mapping[str, str],
    label_column: str,
) -> DataFrame:
    """Compute row counts and control totals, summing as decimals so that identical data yields identical totals."""

    def summarize_table(name: str, column: str) -> DataFrame:
        total = sum_or_zero(col(column).cast("decimal(38, 15)")).cast("double")
        return read_table(name).select(
            lit(name).alias(label_column),
            count("*").alias("row_count"),
            total.alias("total"),
        )

    return reduce(
        DataFrame.union,
        [summarize_table(name, column) for name, column in total_columns.items()],
    )


def models_full_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Recompute all five report tables from scratch, for example after a backfill.

    Returns each table's row count and control total, which can be used to reconcile two refreshes.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    run_models(
        read_events(spark, data_dir),
        read_products(spark, data_dir),
        warehouse,
        full_refresh=True,
    )
    return compute_control_totals(warehouse)


def models_scheduled_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoffs: Cutoffs = DEFAULT_CUTOFFS,
    full_refresh: bool = False,
    run_id: str | None = None,
) -> DataFrame:
    """Run the scheduled hourly update of all five report tables.

    Returns the control totals logged after every run so far. Interrupted runs are resumed and retries of completed
    runs are skipped; see :func:`tillwise.plans.replay.iter_scheduled_runs` for how runs are identified.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    events = read_events(spark, data_dir)
    products = read_products(spark, data_dir)
    run_log = warehouse.table("model_runs")
    for run in iter_scheduled_runs(run_log, "schedule", cutoffs, run_id, full_refresh):
        if not run_log.has_taken(run.step):
            run_models(run.sees(events), products, warehouse, full_refresh, run.step)
            run_log.append(
                compute_control_totals(warehouse).select(
                    lit(run.step.number).alias("run_number"), "*"
                ),
                run.step,
            )
    return run_log.read()


def publish_reports(warehouse: Warehouse, output_dir: str) -> None:
    """Export the five report tables as plain Parquet to ``output_dir/name``, overwriting the previous export."""
    reports = {
        name: warehouse.table(name).read().drop(*_INTERMEDIATE_COLUMNS)
        for name in REPORT_TOTALS
    }
    export(
        {f"{output_dir.removesuffix('/')}/{name}": df for name, df in reports.items()}
    )


def reports_publish(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoffs: Cutoffs = (DEFAULT_CUTOFFS[0], None),
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuild the five reports and publish them to fixed paths that any dashboard tool can read.

    Publishes once per cutoff, by default under ``exports/reports``. Returns each report's row count and control total,
    read back from its published path after each publication.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    publication_totals = []
    events = read_events(spark, data_dir)
    products = read_products(spark, data_dir)
    output_dir = output_dir or warehouse.export_path("reports")
    for publication_number, cutoff in enumerate(cutoffs, start=1):
        run_models(
            filter_received_before(events, cutoff),
            products,
            warehouse,
            full_refresh=True,
        )
        publish_reports(warehouse, output_dir)
        totals = _aggregate_control_totals(
            lambda name: spark.read.parquet(f"{output_dir}/{name}"),
            REPORT_TOTALS,
            "report",
        )
        publication_totals.append(
            materialize(
                totals.select(lit(publication_number).alias("publication"), "*")
            )
        )
    return reduce(DataFrame.union, publication_totals)
