"""Revenue over time, by dashboard filter and by product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    trunc,
    when,
    xxhash64,
)

from tillwise.functions.measures import (
    is_event_type,
    safe_divide,
    sum_or_zero,
    sum_columns,
)
from tillwise.functions.money import (
    convert_cents_to_currency,
    line_cents,
    price_cents,
    returned_cents,
)
from tillwise.functions.utc import utc_date, utc_hour, utc_month
from tillwise.operators.ordered import build_ordered_rows, total
from tillwise.plans.categories import with_category
from tillwise.schemas import PURCHASE, RETURN
from tillwise.session import shuffle_partitions
from tillwise.sources.inputs import read_events, read_products
from tillwise.sources.scratch import materialize_with_metrics
from tillwise.sources.warehouse import Table, Warehouse, overwrite_and_read

# Maps each cube dimension to the bit it sets in the rolled_up bitmask when it is rolled up.
CUBE_DIMENSIONS = {"sale_month": 8, "category": 4, "source": 2, "on_sale": 1}


def _aggregate_revenue_by(events: DataFrame, period: Column) -> DataFrame:
    return convert_cents_to_currency(
        events.where(is_event_type(PURCHASE))
        .groupBy(period)
        .agg(
            F.sum(line_cents()).alias("total_revenue_cents"),
            count("*").alias("purchases"),
        )
    )


def revenue_by_day(events: DataFrame) -> DataFrame:
    """Aggregate revenue and purchase count for each day with purchases. Revenue is null if all are unpriced."""
    return _aggregate_revenue_by(events, utc_date().alias("sale_date"))


def revenue_by_hour(events: DataFrame) -> DataFrame:
    """Aggregate revenue and purchase count for each hour with purchases. Revenue is null if all are unpriced."""
    return _aggregate_revenue_by(events, utc_hour().alias("sale_hour"))


def roll_up_hourly_to_daily(hourly_totals: DataFrame) -> DataFrame:
    """Roll up :func:`revenue_by_hour` output to match :func:`revenue_by_day`, without rescanning the events."""
    revenue = F.sum(price_cents("total_revenue")).alias("total_revenue_cents")
    return convert_cents_to_currency(
        hourly_totals.groupBy(utc_date("sale_hour").alias("sale_date")).agg(
            revenue, *sum_columns("purchases")
        )
    )


def daily_revenue_table(warehouse: Warehouse, name: str = "daily_revenue") -> Table:
    """Return a warehouse table keyed by ``sale_date`` and partitioned by month."""
    return warehouse.table(name, partition_by=trunc("sale_date", "month"))


def hourly_revenue_table(warehouse: Warehouse, name: str = "hourly_revenue") -> Table:
    """Return a warehouse table keyed by ``sale_hour`` and partitioned by month."""
    return warehouse.table(name, partition_by=utc_month("sale_hour"))


def daily_revenue(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Recompute daily revenue from all events and overwrite its table."""
    table = daily_revenue_table(Warehouse(spark, warehouse_dir))
    return overwrite_and_read(table, revenue_by_day(read_events(spark, data_dir))).drop(
        "purchases"
    )


def hourly_revenue(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Recompute hourly revenue from all events and overwrite its table."""
    table = hourly_revenue_table(Warehouse(spark, warehouse_dir))
    return overwrite_and_read(
        table, revenue_by_hour(read_events(spark, data_dir))
    ).drop("purchases")


def compute_net_revenue(events: DataFrame) -> DataFrame:
    """Compute daily revenue net of that day's returns, with a running total."""
    daily_totals = (
        events.where(is_event_type(PURCHASE, RETURN))
        .groupBy(utc_date().alias("event_date"))
        .agg(
            sum_or_zero(line_cents(), is_event_type(PURCHASE)).alias(
                "gross_revenue_cents"
            ),
            sum_or_zero(returned_cents(), is_event_type(RETURN)).alias(
                "returned_value_cents"
            ),
        )
        .withColumn(
            "net_revenue_cents", expr("gross_revenue_cents - returned_value_cents")
        )
    )
    # An unpartitioned window is safe here: its input has one row per day, regardless of event volume.
    cumulative_window = Window.orderBy("event_date")
    return convert_cents_to_currency(
        daily_totals.withColumn(
            "cumulative_net_revenue_cents",
            F.sum("net_revenue_cents").over(cumulative_window),
        )
    )


def net_revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily and cumulative revenue net of refunds.

    Returns are attributed to the return date rather than the purchase date, so a day's net revenue can be negative.
    """
    return compute_net_revenue(read_events(spark, data_dir))


def build_revenue_cube(events: DataFrame, products: DataFrame) -> DataFrame:
    """Compute revenue, units and exact distinct order and buyer counts for all 16 grouping sets of the cube.

    A plain cube with two distinct counts would shuffle 48 copies of every purchase. Instead, each purchase is emitted
    once keyed by session and once by buyer, and is expanded to the 16 grouping sets only after repartitioning by id.
    """
    stacked_purchases = (
        with_category(events.where(is_event_type(PURCHASE)), products)
        .withColumns({"sale_month": utc_month(), "cents": line_cents()})
        .selectExpr(
            *CUBE_DIMENSIONS,
            "stack(2, true, session_id, cents, quantity, false, user_id, null, null) as (is_order, id, cents, units)",
        )
    )
    sums = sum_columns("cents", "units")
    cells = stacked_purchases.groupBy("is_order", "id", *CUBE_DIMENSIONS).agg(*sums)
    # Salt null ids (e.g. all guests) to avoid skew. They are not counted, so their cells need not be co-located.
    cells = cells.withColumn("spread", when(isnull("id"), xxhash64(*CUBE_DIMENSIONS)))
    # An explicit partition count stops Spark from coalescing partitions that are about to grow 16x.
    partitioned_cells = cells.repartition(
        shuffle_partitions(events.sparkSession), "is_order", "id", "spread"
    )
    masked_dimensions = {
        name: expr(f"if(rolled_up & {bit} = 0, {name}, null)")
        for name, bit in CUBE_DIMENSIONS.items()
    }
    return convert_cents_to_currency(
        partitioned_cells.withColumn(
            "rolled_up", expr(f"explode(sequence(0, {sum(CUBE_DIMENSIONS.values())}))")
        )
        .withColumns(masked_dimensions)
        .groupBy("is_order", "id", "spread", "rolled_up", *CUBE_DIMENSIONS)
        .agg(*sums)
        .groupBy("rolled_up", *CUBE_DIMENSIONS)
        .agg(
            sum_or_zero("cents").alias("total_revenue_cents"),
            sum_or_zero("units").alias("units_sold"),
            expr("count(id) filter (where is_order) as orders"),
            expr("count(id) filter (where not is_order) as buyers"),
        )
    )


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales totals for every combination of the dashboard's four filters.

    Order and buyer counts are not additive across cells, so each combination has its own rows. ``rolled_up``
    distinguishes a rolled-up dimension from one whose value is null.
    """
    return build_revenue_cube(
        read_events(spark, data_dir), read_products(spark, data_dir)
    )


def classify_products_abc(
    events: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive revenue, highest first, and add their cumulative share and ABC class.

    A product is in class A if higher-ranked products account for less than ``a_percent`` of revenue; likewise for B.
    """
    product_revenue, metrics = materialize_with_metrics(
        events.where(is_event_type(PURCHASE) & isnotnull("product_id"))
        .groupBy("product_id")
        .agg(F.sum(line_cents()).alias("total_revenue_cents"))
        .where("total_revenue_cents > 0"),
        overall=sum_or_zero("total_revenue_cents"),
    )
    revenue = col("total_revenue_cents")
    grand_total = lit(metrics["overall"])
    ordered_products = build_ordered_rows(
        product_revenue.withColumn("negated", -revenue),
        [],
        ["negated", "product_id"],
        size=metrics["rows"],
    )
    ranked = ordered_products.before(
        ahead=total(lit(1)), earned_ahead=total(revenue)
    ).rows.fillna(0)
    preceding_revenue = col("earned_ahead")
    return convert_cents_to_currency(
        ranked.select(
            "product_id",
            expr("ahead + 1 as position"),
            revenue,
            safe_divide(preceding_revenue + revenue, grand_total).alias(
                "cumulative_share"
            ),
            when(preceding_revenue * 100 < grand_total * a_percent, "A")
            .when(preceding_revenue * 100 < grand_total * b_percent, "B")
            .otherwise("C")
            .alias("abc_class"),
        )
    )


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Pareto analysis of revenue concentration across products."""
    return classify_products_abc(read_events(spark, data_dir))
