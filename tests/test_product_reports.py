"""Tests for the KPI, health and trending reports on small inputs with hand-calculated expected results."""

from __future__ import annotations

from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import event, create_input_df, product, rows, write_data_folder
from tillwise.plans.health import (
    HealthWeights,
    product_health_score,
    compute_health_scores,
)
from tillwise.plans.kpis import compute_kpis
from tillwise.plans.pricing import bucket_by_discount
from tillwise.plans.trending import (
    count_daily_views,
    compute_latest_trending_scores,
    score_calendar_trends,
    score_trends,
)
from tillwise.schemas import LIST_PRICES

DAY = "2025-06-01"


@pytest.fixture
def tables(spark):
    return lambda events, products: (
        create_input_df(spark, "live_events", events),
        create_input_df(spark, "products", products),
    )


def test_computes_kpis_for_single_product(tables):
    events = [
        *[event("product_view", DAY) for _ in range(8)],
        event("purchase", DAY, sale_price=10.0, quantity=3, on_sale=True),
        event("purchase", DAY, sale_price=20.0, on_sale=None),
        event("purchase", DAY, sale_price=None, session_id="session-2"),
        event("return_item", DAY, quantity=-2),
        event("Purchase", DAY),
    ]
    assert rows(compute_kpis(*tables(events, [product("A")]))) == [
        ("A", "Item A", "Toys", 50.0, 5, 15.0, 4.0, 2 / 8, 3 / 5, 1)
    ]


def test_rates_are_null_without_sales_or_views(tables):
    events = [
        event("purchase", DAY, product_id="sold"),
        event("product_view", DAY, product_id="viewed"),
        event("purchase", DAY, product_id="unlisted"),
        event("purchase", DAY, product_id=None),
    ]
    kpis = compute_kpis(
        *tables(events, map(product, ["idle", "sold", "viewed"])), counts=[]
    )
    assert rows(kpis.drop("product_name", "category", "average_customer_rating")) == [
        ("idle", 0.0, 0, None, None, None),
        ("sold", 10.0, 1, 10.0, None, 0.0),
        ("viewed", 0.0, 0, None, None, None),
    ]


def test_single_sold_product_scores_only_return_rate_weight(tables):
    kpis = compute_kpis(
        *tables([event("purchase", DAY)], [product("A"), product("unsold")])
    )
    assert rows(compute_health_scores(kpis)) == [("A", 20.0, 10.0, 4.0, 0.0)]


def test_revenues_tie_at_cent_precision_and_null_rating_ranks_lowest(tables):
    events = [
        event("purchase", DAY, product_id="A", sale_price=0.1),
        event("purchase", DAY, product_id="A", sale_price=0.2),
        event("purchase", DAY, product_id="B", sale_price=0.3),
        event("purchase", DAY, product_id="C", sale_price=5.0),
        *[event("return_item", DAY, product_id="C", quantity=-1) for _ in range(3)],
    ]
    kpis = compute_kpis(
        *tables(
            events,
            [product("A", avg_rating=None), product("B", avg_rating=1.0), product("C")],
        )
    )
    assert rows(compute_health_scores(kpis)) == [
        ("A", 20.0, 0.3, None, 0),
        ("B", 35.0, 0.3, 1.0, 0),
        ("C", 80.0, 5.0, 4.0, 3),
    ]
    assert [
        row[1] for row in rows(compute_health_scores(kpis, HealthWeights(0, 0, 100)))
    ] == [100, 100, 0]


def test_rows_with_duplicate_ids_are_each_scored_once_and_sorted_descending(
    spark, tmp_path
):
    products = [product("A", avg_rating=rating) for rating in (3.0, 5.0, 4.0)]
    data_dir = write_data_folder(
        tmp_path, live_events=[event("purchase", DAY)], products=products
    )
    assert [
        row.health_score for row in product_health_score(spark, data_dir).collect()
    ] == [50.0, 35.0, 20.0]


@pytest.mark.parametrize("points", [(50, 30, 10), (110, -10, 0), (49.5, 30.5, 20)])
def test_weights_must_be_non_negative_integers_summing_to_100(points):
    with pytest.raises(ValueError, match="add up to 100"):
        HealthWeights(*points)


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 9), st.integers(1, 5), st.integers(0, 3)),
        min_size=17,
        max_size=17,
    )
)
def test_scores_are_exact_weighted_ranks_rounded_half_up(spark, measures):
    def expected_score(values: tuple) -> float:
        sales, rating, returns = (
            Decimal(sum(other[n] < values[n] for other in measures)) / 16
            for n in range(3)
        )
        return float(
            (50 * sales + 30 * rating + 20 * (1 - returns)).quantize(
                Decimal("0.01"), ROUND_HALF_UP
            )
        )

    kpis = spark.createDataFrame(
        [(product_id, *values, 1) for product_id, values in enumerate(measures)],
        [
            "product_id",
            "total_revenue",
            "average_customer_rating",
            "returns",
            "units_sold",
        ],
    )
    assert [row[1] for row in rows(compute_health_scores(kpis))] == [
        expected_score(values) for values in measures
    ]


def test_trending_score_skips_days_without_views_unless_calendar_based(tables):
    days = ["2025-06-01", "2025-06-02", *["2025-06-20"] * 7]
    events = [
        *[event("product_view", day) for day in days],
        event("product_view", DAY, product_id="unlisted"),
    ]
    events, products = tables(
        events, [product("A"), product("A", product_name="Other name")]
    )
    last_day = date(2025, 6, 20)
    assert rows(score_trends(count_daily_views(events), products)) == [
        ("A", "Item A", last_day, 1.0, 3.0, 3.0)
    ]
    assert rows(compute_latest_trending_scores(count_daily_views(events), 1, 2))[0] == (
        "A",
        last_day,
        7 / 4,
        7.0,
        4.0,
    )
    assert rows(score_calendar_trends(events, products)) == [
        ("A", last_day, 1.0, 9 / 28, 1 / (9 / 28))
    ]


def test_discount_buckets_use_list_price_effective_on_purchase_date(spark, tables):
    events = [
        event("purchase", DAY, sale_price=price)
        for price in (110.0, 90.01, 90.0, 80.01)
    ]
    events.append(event("purchase", DAY, product_id="B", quantity=2))
    price_periods = [
        (1, "A", date(2025, 1, 1), None, 150.0),
        (2, "A", date(2025, 6, 1), None, 1000.0),
        (3, "A", date(2025, 6, 1), date(2025, 6, 1), 100.0),
        (4, "A", date(2025, 6, 2), None, 70.0),
        (5, "B", date(2025, 1, 1), date(2025, 5, 31), 20.0),
    ]
    prices = create_input_df(
        spark,
        "list_prices",
        [dict(zip(LIST_PRICES.names, period, strict=True)) for period in price_periods],
    )
    assert rows(
        bucket_by_discount(*tables(events, [product("A"), product("B")]), prices)
    ) == [
        ("Toys", None, 1, 2, 20.0, None),
        ("Toys", 0, 2, 2, 200.01, -0.01),
        ("Toys", 10, 2, 2, 170.01, 29.99),
    ]
