"""Tests that sketch-based reports stay within their error bounds."""

from __future__ import annotations

import numpy as np
import pytest

from tests.awkward_shop import generate_edge_case_tables
from tests.support import rows, run_sql, write_data_folder
from tillwise.plans.estimates import (
    approx_active_users,
    approx_order_value_quantiles,
    approx_product_conversion,
    approx_top_viewed_products,
)
from tillwise.plans.sql.common import DAY, PURCHASES, WEEK


@pytest.fixture(scope="module", params=["awkward", "crowded"])
def data(request, spark, tmp_path_factory) -> str:
    """Write a small edge-case dataset, or one whose cardinality is too high for the sketches to be exact."""
    folder = write_data_folder(
        tmp_path_factory.mktemp(request.param), **generate_edge_case_tables(seed=5)
    )
    if request.param == "crowded":
        spark.range(0, 600_000, numPartitions=4).selectExpr(
            "string(id) as event_id",
            "timestamp_seconds(1750000000 + id) as event_timestamp",
            "if(id % 3 = 0, 'purchase', 'product_view') as event_type",
            "string(id % 150001) as user_id",
            "string(id div 5) as session_id",
            "string(int(pow(1e6, rand(1)))) as product_id",
            "false as on_sale",
            "round(exp(9 * rand(2)), 2) as sale_price",
            "1L as quantity",
            "bigint(null) as rating",
            "'email' as source",
            "event_timestamp as received_at",
        ).write.mode("append").parquet(f"{folder}/live_events.parquet")
    return folder


def test_approx_product_conversion_within_error_bounds(spark, data):
    exact_sql = """
        select product_id, count(*) filter (event_type = 'product_view'),
            count(distinct session_id) filter (event_type = 'purchase')
        from live_events where product_id is not null group by 1 having bool_or(event_type = 'purchase')
    """
    for actual, (product_id, views, orders) in zip(
        rows(approx_product_conversion(spark, data)),
        rows(run_sql(data, exact_sql)),
        strict=True,
    ):
        assert actual == (
            product_id,
            views,
            pytest.approx(orders, rel=0.05),
            actual[2] / views if views else None,
        )


def test_approx_active_users_within_error_bounds(spark, data):
    exact_sql = f"""
        select today, count(*) filter ({DAY} = today), count(distinct user_id) filter ({DAY} = today),
            count(distinct user_id) filter ({DAY} > today - 7), count(distinct user_id)
        from (select distinct {DAY} as today from live_events) join live_events on {DAY} between today - 27 and today
        group by 1
    """
    for actual, expected in zip(
        rows(approx_active_users(spark, data)),
        rows(run_sql(data, exact_sql)),
        strict=True,
    ):
        assert actual[:2] == expected[:2] and actual[2:] == pytest.approx(
            expected[2:], rel=0.03
        )


def test_approx_order_value_quantiles_within_error_bounds(spark, data):
    exact_sql = f"""
        select order_month, list(value) from (
            select date_trunc('month', min(event_timestamp))::date as order_month, sum(amount)::double as value
            from {PURCHASES} where session_id is not null and amount is not null group by session_id
        ) group by 1
    """
    values = {
        month: np.array(orders) for month, orders in rows(run_sql(data, exact_sql))
    }
    estimates = rows(approx_order_value_quantiles(spark, data))
    assert [row[:3] for row in estimates] == [
        (month, p, len(values[month])) for month in values for p in (50, 90, 99)
    ]
    for month, percentile, _, value in estimates:
        assert value in values[month]
        assert (
            np.mean(values[month] < value) - 0.001
            <= percentile / 100
            <= np.mean(values[month] <= value) + 0.001
        )


def test_approx_top_viewed_products_within_error_bounds(spark, data):
    exact_sql = f"""
        select {WEEK} as week_start, product_id, count(*), (sum(count(*)) over (partition by week_start))::bigint
        from live_events where event_type = 'product_view' and product_id is not null group by 1, 2
    """
    estimates = {
        row[:2]: row[2:] for row in rows(approx_top_viewed_products(spark, data))
    }
    for week, product_id, views, week_views in rows(run_sql(data, exact_sql)):
        if estimate := estimates.pop((week, product_id), None):
            assert views >= 0.002 * week_views
            assert estimate == (
                week_views,
                pytest.approx(views, abs=0.0005 * week_views),
            )
        else:
            assert views < 0.0025 * week_views
    assert not estimates
