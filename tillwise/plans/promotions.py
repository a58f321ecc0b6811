"""KPIs and sales uplift for the periods in the promotion calendar. Periods may overlap."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    date_sub,
    expr,
    trunc,
    unix_date,
    when,
)

from tillwise.functions.measures import is_event_type, sum_or_zero, sum_columns
from tillwise.functions.money import convert_cents_to_currency
from tillwise.functions.utc import utc_date
from tillwise.plans.categories import with_category
from tillwise.plans.kpis import conversion_rate, discounted_share, sales_aggregates
from tillwise.schemas import PURCHASE, VIEW
from tillwise.sources.inputs import (
    read_discount_periods,
    read_events,
    read_products,
    filter_events_in_date_ranges,
)

_VALID_PERIOD_PREDICATE = "start_date <= end_date"

# Date ranges beyond this limit are merged into the last one, which scans more days but keeps the predicate small.
_MAX_SPANS = 64


def _filter_to_periods(
    events: DataFrame, periods: DataFrame, lookback_days: int = 0
) -> DataFrame:
    """Restrict the events scan to date ranges covering each period and the ``lookback_days`` before it.

    At most one date range per calendar month is collected to the driver.
    """
    epoch_ordinal = date(1970, 1, 1).toordinal()
    by_start_month = periods.where(_VALID_PERIOD_PREDICATE).groupBy(
        trunc("start_date", "month")
    )
    bounds = by_start_month.agg(
        unix_date(F.min("start_date")) - lookback_days, unix_date(F.max("end_date"))
    )
    merged_ranges: list[list[int]] = []
    for start, end in sorted(row[1:] for row in bounds.collect()):
        if merged_ranges and (
            start <= merged_ranges[-1][1] + 1 or len(merged_ranges) == _MAX_SPANS
        ):
            merged_ranges[-1][1] = max(merged_ranges[-1][1], end)
        else:
            merged_ranges.append([start, end])

    def to_date(epoch_day: int) -> date:
        return date.fromordinal(
            min(max(epoch_day + epoch_ordinal, 1), date.max.toordinal())
        )

    return filter_events_in_date_ranges(
        events, [(to_date(start), to_date(end)) for start, end in merged_ranges]
    )


def _assign_to_periods(
    daily: DataFrame, periods: DataFrame, lookback_days: int = 0
) -> DataFrame:
    """Join each row to every period covering its ``category`` and ``day``, extending periods back by ``lookback_days``.

    Periods are exploded by month to turn the range join into an equi-join, and by day of month so that a month's rows
    can be spread across tasks.
    """
    exploded_periods = (
        periods.where(_VALID_PERIOD_PREDICATE)
        .withColumnRenamed("category", "scope")
        .withColumn("first_day", date_sub("start_date", lookback_days))
        .withColumn(
            "month",
            expr(
                "explode(sequence(trunc(first_day, 'month'), end_date, interval 1 month))"
            ),
        )
        .withColumn("day_number", expr("explode(sequence(1, 31))"))
    )
    covers_day = expr(
        "trunc(day, 'month') = month and day(day) = day_number and day between first_day and end_date"
    )
    return daily.join(
        exploded_periods, covers_day & expr("scope is null or scope = category")
    )


def slice_kpis_by_period(
    events: DataFrame, products: DataFrame, periods: DataFrame
) -> DataFrame:
    """Compute the KPIs of each catalogue product for each promotion period that applies to it."""
    # Views aggregate to one row per product and day; only purchases keep their session ID, for the distinct count.
    order_id = when(is_event_type(PURCHASE), col("session_id")).alias("order_id")
    relevant_events = _filter_to_periods(events, periods).where(
        is_event_type(VIEW, PURCHASE)
    )
    daily = relevant_events.groupBy(
        "product_id", utc_date().alias("day"), order_id
    ).agg(*sales_aggregates())
    return convert_cents_to_currency(
        _assign_to_periods(with_category(daily, products, keep_unknown=False), periods)
        .groupBy("period_id", "product_id")
        .agg(
            count_distinct("order_id").alias("orders"),
            *sum_columns(
                "views",
                "purchases",
                "units_sold",
                "discounted_units",
                "total_revenue_cents",
            ),
        )
        .select(
            "period_id",
            "product_id",
            "views",
            "orders",
            "units_sold",
            "total_revenue_cents",
            conversion_rate(),
            discounted_share(),
        )
    )


def kpis_by_discount_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's KPIs during each promotion that applied to it."""
    periods = read_discount_periods(spark, data_dir)
    return slice_kpis_by_period(
        read_events(spark, data_dir), read_products(spark, data_dir), periods
    )


def measure_uplift(
    events: DataFrame, products: DataFrame, periods: DataFrame, baseline_days: int = 14
) -> DataFrame:
    """Compare average daily units and revenue during each promotion with the preceding ``baseline_days``.

    Periods that end before they start are skipped.
    """
    purchases = _filter_to_periods(events, periods, baseline_days).where(
        is_event_type(PURCHASE)
    )
    daily = purchases.groupBy("product_id", utc_date().alias("day")).agg(
        *sales_aggregates()
    )
    by_category_day = with_category(daily, products).groupBy("category", "day")
    in_promotion = expr("day >= start_date")
    period_totals = (
        _assign_to_periods(
            by_category_day.agg(*sum_columns("units_sold", "total_revenue_cents")),
            periods,
            baseline_days,
        )
        .groupBy("period_id")
        .agg(
            sum_or_zero("units_sold", in_promotion).alias("units_during"),
            sum_or_zero("units_sold", ~in_promotion).alias("units_before"),
            sum_or_zero("total_revenue_cents", in_promotion).alias(
                "revenue_during_cents"
            ),
            sum_or_zero("total_revenue_cents", ~in_promotion).alias(
                "revenue_before_cents"
            ),
        )
    )
    output_cols = []
    for metric, uplift_col in (("units", "unit_uplift"), ("revenue", "revenue_uplift")):
        promotion_avg = expr(
            f"coalesce({metric}_during, 0) / (datediff(end_date, start_date) + 1)"
        )
        baseline_avg = expr(f"coalesce({metric}_before, 0) / {baseline_days}")
        output_cols += [
            promotion_avg.alias(f"daily_{metric}"),
            baseline_avg.alias(f"baseline_{metric}"),
            when(baseline_avg > 0, promotion_avg / baseline_avg).alias(uplift_col),
        ]
    return (
        periods.where(_VALID_PERIOD_PREDICATE)
        .join(convert_cents_to_currency(period_totals), "period_id", "left")
        .select("period_id", *output_cols)
    )


def discount_period_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each promotion's average daily sales against a baseline of the preceding 14 days.

    Uplift is the ratio of the promotion average to the baseline, and is null unless the baseline is positive.
    """
    periods = read_discount_periods(spark, data_dir)
    return measure_uplift(
        read_events(spark, data_dir), read_products(spark, data_dir), periods
    )
