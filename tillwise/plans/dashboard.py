"""The product tables behind the dashboard: one wide lifetime table, and answers to its filters."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillwise.operators.joins import lookup_join
from tillwise.plans.health import compute_health_scores
from tillwise.plans.kpis import compute_kpis
from tillwise.plans.trending import count_daily_views, compute_latest_trending_scores
from tillwise.sources.inputs import (
    read_events,
    read_products,
    filter_events_in_date_ranges,
)
from tillwise.sources.scratch import materialize
from tillwise.sources.warehouse import Warehouse, overwrite_and_read

_FUNNEL_COUNTS = ["views", "cart_adds", "purchases"]


class DashboardFilter(NamedTuple):
    """Optional dashboard filters. The dates (inclusive) and ``on_sale`` filter events; ``category`` filters products."""

    first_day: date | None = None
    last_day: date | None = None
    category: str | None = None
    on_sale: bool | None = None


DEFAULT_FILTERS = {
    "all": DashboardFilter(),
    "june": DashboardFilter(date(2025, 6, 1), date(2025, 6, 30)),
    "discounted": DashboardFilter(on_sale=True),
    "spring_earbuds": DashboardFilter(
        date(2025, 4, 1), date(2025, 5, 31), "Earbuds", on_sale=False
    ),
}


def _with_health_score(kpis: DataFrame) -> DataFrame:
    """Add ``return_rate`` and ``health_score`` to materialized KPI rows; both are null for rows with no units sold."""
    # Catalogue rows with the same id and rating have the same score, so these two columns suffice as the join key.
    join_keys = ["product_id", "average_customer_rating"]
    scores = (
        compute_health_scores(kpis)
        .select(*join_keys, "return_rate", "health_score")
        .distinct()
    )
    return lookup_join(kpis, scores, join_keys, "left")


def select_products(
    events: DataFrame, products: DataFrame, selection: DashboardFilter
) -> DataFrame:
    """Compute KPIs for the filtered products and events, with health scores ranked within that selection."""
    events = filter_events_in_date_ranges(
        events, [(selection.first_day, selection.last_day)]
    )
    if selection.on_sale is not None:
        events = events.where(col("on_sale") == selection.on_sale)
    if selection.category is not None:
        products = products.where(col("category") == selection.category)
    return _with_health_score(materialize(compute_kpis(events, products))).drop(
        "returns"
    )


def dashboard_filtered_products(
    spark: SparkSession,
    data_dir: str,
    selections: Mapping[str, DashboardFilter] = DEFAULT_FILTERS,
) -> DataFrame:
    """Report product KPIs and health scores filtered by date range, category and sale flag.

    Returns one row per named selection and matching catalogue row. No stored table is modified.
    """
    events = read_events(spark, data_dir)
    products = read_products(spark, data_dir)
    results = [
        select_products(events, products, selection).select(
            lit(name).alias("selection"), "*"
        )
        for name, selection in selections.items()
    ]
    return reduce(DataFrame.union, results)


def build_product_extract(events: DataFrame, products: DataFrame) -> DataFrame:
    """Return exactly one row per catalogue row, with its KPIs, health score, trending score and funnel counts."""
    kpis = materialize(compute_kpis(events, products, [*_FUNNEL_COUNTS, "returns"]))
    trends = compute_latest_trending_scores(count_daily_views(events))
    return lookup_join(_with_health_score(kpis), trends, ["product_id"], "left").select(
        "product_id",
        "product_name",
        "category",
        "total_revenue",
        "units_sold",
        "view_to_sale_conversion_rate",
        "discount_effectiveness_ratio",
        "health_score",
        "trending_score",
        *_FUNNEL_COUNTS,
    )


def dashboard_product_extract(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite and return the denormalized product table, which the dashboard can query without joins."""
    extract = build_product_extract(
        read_events(spark, data_dir), read_products(spark, data_dir)
    )
    return overwrite_and_read(
        Warehouse(spark, warehouse_dir).table("dashboard_products"), extract
    )
