"""Tests for late-data handling in each incremental strategy, failure recovery and idempotent reruns."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import expr

from tests.awkward_shop import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    at,
    event,
    create_input_df,
    product,
    rows,
    run_sql,
    write_data_folder,
)
from tillwise.plans.arrivals import upsert_product_kpis, update_affected_hours
from tillwise.plans.incremental import (
    audit_drift,
    update_daily_revenue,
    update_hourly_revenue,
    update_recent_days,
)
from tillwise.plans.refresh import (
    compute_control_totals,
    models_scheduled_run,
    run_models,
)
from tillwise.plans.revenue import daily_revenue_table, hourly_revenue_table
from tillwise.plans.sql.refresh import MODELS_SCHEDULED_RUN
from tillwise.sources.filesystem import FileSystem
from tillwise.sources.scratch import materialize


@pytest.fixture
def purchases(spark):
    """Return a factory that builds purchase events from a mapping of timestamp to sale price."""

    def build(prices: dict[str, float | None]):
        return create_input_df(
            spark,
            "live_events",
            [event("purchase", time, sale_price=prices[time]) for time in prices],
        )

    return build


@pytest.fixture
def stop_once_before(monkeypatch):
    """Return a function that injects a one-time failure for a given table and commit number."""
    original_publish = FileSystem.publish
    pending_failures = []

    def publish_or_fail(fs, text, path):
        if pending_failures and path.endswith(pending_failures[0]):
            raise ConnectionError(
                f"stopped by the test before {pending_failures.pop(0)}"
            )
        original_publish(fs, text, path)

    monkeypatch.setattr(FileSystem, "publish", publish_or_fail)
    return lambda table, commit: pending_failures.append(
        f"/{table}/_commits/{commit:08d}.json"
    )


def _read_revenues(table) -> list[float | None]:
    return [row[1] for row in rows(table.read())]


INITIAL_SALES = {
    "2025-05-20 10:00": 1.0,
    "2025-05-31 10:00": None,
    "2025-06-02 10:00": 4.0,
}
UPDATED_SALES = {
    **INITIAL_SALES,
    "2025-05-20 11:00": 10.0,
    "2025-05-31 11:00": 20.0,
    "2025-06-02 11:00": 40.0,
}


def test_existing_days_are_unchanged_until_full_refresh(warehouse, purchases):
    table = daily_revenue_table(warehouse)
    all_events = purchases({**UPDATED_SALES, "2025-06-03 00:00": 8.0})
    update_daily_revenue(purchases(INITIAL_SALES), table)
    for _ in range(2):
        update_daily_revenue(all_events, table)
        assert _read_revenues(table) == [1.0, None, 4.0, 8.0]
    assert rows(audit_drift(table.read(), all_events))[0] == (
        date(2025, 5, 20),
        "stale",
        1,
        1.0,
        11.0,
    )
    update_daily_revenue(all_events, table, full_refresh=True)
    assert _read_revenues(table) == [11.0, 20.0, 44.0, 8.0]


def test_lookback_updates_only_days_in_window(warehouse, purchases):
    table = daily_revenue_table(warehouse)
    update_recent_days(purchases(INITIAL_SALES), table, run=1)
    update_recent_days(purchases(UPDATED_SALES), table, run=2)
    assert _read_revenues(table) == [1.0, 20.0, 44.0]


def test_empty_table_is_populated_by_lookback_but_not_by_high_water_mark(
    warehouse, purchases
):
    table = daily_revenue_table(warehouse)
    update_daily_revenue(purchases({}), table)
    update_daily_revenue(purchases(INITIAL_SALES), table)
    assert _read_revenues(table) == []
    update_recent_days(purchases(INITIAL_SALES), table)
    assert _read_revenues(table) == [1.0, None, 4.0]


def test_recomputed_hour_drops_boundary_event_unless_updated_by_arrival(
    warehouse, purchases
):
    by_event_time = hourly_revenue_table(warehouse)
    by_arrival = hourly_revenue_table(warehouse, "restated")
    initial = {"2025-06-18 14:00": 10.0, "2025-06-18 14:20": 5.0}
    for run, prices in enumerate(
        [
            initial,
            {**initial, "2025-06-18 14:50": 2.0},
            {**initial, "2025-06-18 14:50": 2.0},
        ],
        start=1,
    ):
        update_hourly_revenue(purchases(prices), by_event_time)
        update_affected_hours(purchases(prices), by_arrival, run)
    assert _read_revenues(by_event_time) == [7.0]
    assert rows(by_arrival.read()) == [(at("2025-06-18 14:00"), 1700.0, 3, 1, 2)]


def test_order_is_counted_once_across_runs_and_failures(
    spark, warehouse, stop_once_before
):
    kpi_table = warehouse.table("figures")
    ledger_table = warehouse.table("ledger")
    sessions = ["first", "first", "second", "second"]
    events = [
        event("purchase", f"2025-06-0{day}", session_id=session)
        for day, session in enumerate(sessions, start=1)
    ]
    upsert_product_kpis(
        create_input_df(spark, "live_events", events[:1]),
        kpi_table,
        ledger_table,
        run=1,
    )
    stop_once_before("figures", commit=2)
    with pytest.raises(ConnectionError):
        upsert_product_kpis(
            create_input_df(spark, "live_events", events[:3]),
            kpi_table,
            ledger_table,
            run=2,
        )
    for run in (3, 4):
        upsert_product_kpis(
            create_input_df(spark, "live_events", events), kpi_table, ledger_table, run
        )
    assert rows(
        kpi_table.read().select(
            "purchases", "orders", "total_revenue_cents", "last_run"
        )
    ) == [(4, 2, 4000.0, 3)]


def test_lookback_run_updates_daily_and_hourly_revenue(spark, warehouse, purchases):
    products = create_input_df(spark, "products", [product("A")])
    run_models(purchases(INITIAL_SALES), products, warehouse)
    run_models(purchases(UPDATED_SALES), products, warehouse, lookback_days=2)
    assert _read_revenues(daily_revenue_table(warehouse)) == [1.0, 20.0, 44.0]
    assert _read_revenues(hourly_revenue_table(warehouse)) == [
        1.0,
        None,
        20.0,
        4.0,
        40.0,
    ]


def test_failed_model_leaves_table_unchanged_and_skips_only_downstream_models(
    spark, warehouse, purchases
):
    products = materialize(create_input_df(spark, "products", [product("A")]))
    run_models(purchases({"2025-06-01": 1.0}), products, warehouse)
    health_folders = warehouse.table("product_health_score").folders()
    failing_products = products.withColumn(
        "avg_rating", expr("if(product_id = 'A', raise_error('boom'), avg_rating)")
    )
    with pytest.raises(ExceptionGroup) as exc_info:
        run_models(
            purchases({"2025-06-01": 1.0, "2025-06-02": 2.0}),
            failing_products,
            warehouse,
        )
    assert len(exc_info.value.exceptions) == 1
    assert warehouse.table("product_health_score").folders() == health_folders
    totals = {
        model: total for model, _, total in rows(compute_control_totals(warehouse))
    }
    assert (
        totals["daily_revenue"],
        totals["hourly_revenue"],
        totals["product_kpis"],
    ) == (3.0, 3.0, 1.0)


def test_failed_scheduled_run_resumes_from_unfinished_models(
    spark, tmp_path, warehouse, stop_once_before
):
    data_dir = write_data_folder(tmp_path / "data", **generate_edge_case_tables(seed=8))
    stop_once_before("product_health_score", commit=2)
    with pytest.raises(ExceptionGroup):
        models_scheduled_run(spark, data_dir, warehouse.path)
    assert_same_rows(
        models_scheduled_run(spark, data_dir, warehouse.path),
        run_sql(data_dir, MODELS_SCHEDULED_RUN),
    )
    assert len(list(tmp_path.glob("warehouse/product_kpis/write=*"))) == 3
