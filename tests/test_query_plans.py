"""Query plan tests for the main reports: pruning, predicate pushdown, scan counts and distributed execution."""

from __future__ import annotations

import re
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import array, explode, udf

from tests.support import at, event, create_input_df, product
from tillwise.plans.carts import find_abandoned_sessions
from tillwise.plans.funnels import count_funnel_steps, count_ordered_funnel
from tillwise.plans.health import select_top_and_bottom, compute_health_scores
from tillwise.plans.kpis import compute_kpis
from tillwise.plans.promotions import measure_uplift, slice_kpis_by_period
from tillwise.plans.revenue import build_revenue_cube, revenue_by_day
from tillwise.plans.traffic import summarize_sessions
from tillwise.plans.trending import (
    count_daily_views,
    score_calendar_trends,
    score_trends,
)
from tillwise.sources.event_json import decode_events
from tillwise.sources.inputs import (
    event_table,
    read_backfill_lines,
    read_discount_periods,
    read_events,
    read_products,
    filter_events_since,
    filter_events_in_date_ranges,
)

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

UNSCALABLE_PLAN_PATTERN = (
    "CartesianProduct|BroadcastNestedLoopJoin|SinglePartition|EvalPython"
)


@pytest.fixture
def data(sample_data) -> str:
    return str(sample_data / "sf0.001")


@pytest.fixture
def plan_of(capsys):
    def get_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


def test_revenue_pushes_down_filter_prunes_columns_and_shuffles_once(
    spark, data, plan_of
):
    plan = plan_of(revenue_by_day(read_events(spark, data)))
    assert "EqualTo(event_type,purchase)" in plan
    assert (
        "struct<event_timestamp:timestamp,event_type:string,sale_price:double,quantity:bigint>"
        in plan
    )
    assert plan.count("hashpartitioning") == 1


def test_reports_scan_events_once_without_forcing_broadcast(spark, data, plan_of):
    events = read_events(spark, data)
    products = read_products(spark, data)
    reports = [
        compute_kpis(events, products),
        score_trends(count_daily_views(events), products),
        count_funnel_steps(events, products),
        build_revenue_cube(events, products),
        slice_kpis_by_period(events, products, read_discount_periods(spark, data)),
        summarize_sessions(events),
        find_abandoned_sessions(events),
    ]
    for plan in map(plan_of, reports):
        assert len(re.findall("ReadSchema: .*event_type", plan)) == 1
        assert not re.search(f"{UNSCALABLE_PLAN_PATTERN}|BroadcastExchange", plan)


def test_health_ranking_avoids_single_partition(spark, data, plan_of):
    scores = compute_health_scores(
        compute_kpis(read_events(spark, data), read_products(spark, data))
    )
    plan = plan_of(select_top_and_bottom(scores))
    assert not re.search(UNSCALABLE_PLAN_PATTERN, plan)
    assert "row_number(), 10, Partial" in plan


def test_recent_events_filter_prunes_partitions(spark, warehouse, plan_of):
    for day in ("2025-06-01", "2025-06-18"):
        events = [event("purchase", f"{day} {time}") for time in ("05:00", "23:00")]
        event_table(warehouse).append(create_input_df(spark, "live_events", events))
    recent = filter_events_since(
        read_events(spark, warehouse.path), at("2025-06-18 22:00")
    )
    assert re.search(
        r"PartitionFilters: .*partition_date#\d+ >= 2025-06-18", plan_of(recent)
    )
    assert recent.count() == 1


def test_filter_does_not_duplicate_json_parsing(spark, data, plan_of):
    decoded = decode_events(read_backfill_lines(spark, data), "line")
    filtered = decoded.where(
        "reject_reason is null and event_type = 'purchase' and quantity > 1"
    )
    assert (
        plan_of(filtered).count("from_json") == plan_of(decoded).count("from_json") == 2
    )


def test_promotion_date_filters_are_pushed_down(spark, data, plan_of):
    period = {
        "period_id": 1,
        "start_date": date(2025, 5, 15),
        "end_date": date(2025, 5, 20),
    }
    inputs = (
        read_events(spark, data),
        read_products(spark, data),
        create_input_df(spark, "discount_periods", [period]),
    )
    for report, first_day in (
        (slice_kpis_by_period, "2025-05-15"),
        (measure_uplift, "2025-05-01"),
    ):
        pushed_filters = re.search(
            r"PushedFilters: .*event_timestamp.*", plan_of(report(*inputs))
        )[0]
        assert f"GreaterThanOrEqual(event_timestamp,{first_day}" in pushed_filters
        assert "LessThan(event_timestamp,2025-05-21" in pushed_filters


def test_date_range_filter_prunes_partitions(spark, warehouse, plan_of):
    event_table(warehouse).append(
        create_input_df(
            spark,
            "live_events",
            [event("purchase", f"2025-06-0{n}") for n in (1, 2, 3)],
        )
    )
    filtered = filter_events_in_date_ranges(
        read_events(spark, warehouse.path), [(date(2025, 6, 2), date(2025, 6, 2))]
    )
    assert re.search(
        r"PartitionFilters: .*>= 2025-06-02.*<= 2025-06-02", plan_of(filtered)
    )
    assert filtered.count() == 1


def _with_scan_counter(spark, events):
    """Return the instrumented events and an accumulator that counts the rows read."""
    rows_read = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda event_type: rows_read.add(1) or event_type)
    return (
        events.withColumn("event_type", explode(array(counting_udf("event_type")))),
        rows_read,
    )


def test_ordered_funnel_scans_events_once(spark, data):
    events, rows_read = _with_scan_counter(spark, read_events(spark, data))
    assert count_ordered_funnel(events).collect()
    assert 0 < rows_read.value <= read_events(spark, data).count()


def test_calendar_trends_scan_only_recent_days_of_warehouse_table(
    spark, data, warehouse
):
    days = [date(2025, 1, 1) + timedelta(days=offset) for offset in range(120)]
    event_table(warehouse).append(
        create_input_df(
            spark, "live_events", [event("product_view", str(day)) for day in days]
        )
    )
    events, rows_read = _with_scan_counter(spark, read_events(spark, warehouse.path))
    trend = score_calendar_trends(
        events, create_input_df(spark, "products", [product("A")])
    ).first()
    assert (trend.as_of_date, trend.trending_score) == (
        days[-1],
        1.0,
    ) and rows_read.value == 8 + 28
