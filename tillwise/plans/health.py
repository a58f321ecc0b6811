"""Product health score (0 to 100), based on a product's revenue, rating and return rate ranks.

The functions take the output of :func:`tillwise.plans.kpis.compute_kpis` and score the rows with ``units_sold > 0``.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    desc,
    explode,
    expr,
    inline,
    isnull,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from tillwise.functions.measures import is_event_type
from tillwise.functions.money import convert_cents_to_currency
from tillwise.functions.utc import utc_month
from tillwise.operators.grouping import window_by
from tillwise.operators.ranking import Ranking, percent_rank, with_ranks
from tillwise.plans.kpis import compute_kpis, sales_aggregates
from tillwise.schemas import PURCHASE, RETURN
from tillwise.sources.inputs import read_events, read_products
from tillwise.sources.scratch import materialize, materialize_with_metrics
from tillwise.sources.warehouse import Warehouse, overwrite_and_read


@dataclass(frozen=True)
class HealthWeights:
    """Weight of each rank in the health score, in points that sum to 100."""

    sales: int
    rating: int
    low_returns: int

    def __post_init__(self) -> None:
        weights = astuple(self)
        if sum(weights) != 100 or not all(
            isinstance(weight, int) and weight >= 0 for weight in weights
        ):
            raise ValueError(
                f"weights must be whole, non-negative points that add up to 100, not {weights}"
            )


STANDARD_WEIGHTS = HealthWeights(50, 30, 20)
SCENARIOS = {
    "standard": STANDARD_WEIGHTS,
    "growth": HealthWeights(70, 20, 10),
    "quality": HealthWeights(20, 40, 40),
}

_METRIC_COLUMNS = {
    "sales": "total_revenue",
    "rating": "average_customer_rating",
    "return": "return_rate",
}


def _select_health_metrics(kpis: DataFrame, *extra_cols: str) -> DataFrame:
    sold_products = kpis.where("units_sold > 0").withColumn(
        "return_rate", expr("returns / units_sold")
    )
    return sold_products.select("product_id", *extra_cols, *_METRIC_COLUMNS.values())


def _build_rankings(
    partition_col: str | None = None, prefix: str = ""
) -> dict[str, Ranking]:
    return {
        prefix + name: Ranking(metric_col, partition_col)
        for name, metric_col in _METRIC_COLUMNS.items()
    }


def _weighted_score(weights: HealthWeights) -> Column:
    """Return the weighted sum of the ranks, rounded half up to two decimals.

    Integer arithmetic avoids floating-point errors that would round exact halves down.
    """
    denominator = "greatest(sales_rows - 1, 1)"
    weighted_sum = (
        f"{weights.sales} * sales_smaller + {weights.rating} * rating_smaller"
        f" + {weights.low_returns} * ({denominator} - return_smaller)"
    )
    return expr(
        f"((200 * ({weighted_sum}) + {denominator}) div (2 * {denominator})) / 100"
    )


def _read_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    # Skip views: they make up most of the events, and no KPI used in the score depends on them.
    return compute_kpis(
        read_events(spark, data_dir).where(is_event_type(PURCHASE, RETURN)),
        read_products(spark, data_dir),
    )


def compute_health_scores(
    kpis: DataFrame, weights: HealthWeights = STANDARD_WEIGHTS
) -> DataFrame:
    """Compute the health score of each row with sales, ranked against all other such rows.

    Null ratings rank lowest. Returns are counted per event, not per unit.
    """
    ranked = with_ranks(_select_health_metrics(kpis), _build_rankings())
    return ranked.select(
        "product_id",
        _weighted_score(weights).alias("health_score"),
        *_METRIC_COLUMNS.values(),
    )


def product_health_score(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute and store a 0 to 100 health score per sold product, and return the scores in descending order.

    The score weights the revenue rank at 50%, the catalogue rating rank at 30% and the inverted return rate rank at 20%.
    """
    table = Warehouse(spark, warehouse_dir).table("product_health_score")
    scores = overwrite_and_read(
        table, compute_health_scores(_read_kpis(spark, data_dir))
    )
    # The last sort key avoids skew by spreading a heavily duplicated catalogue row across several tasks.
    return scores.orderBy(desc("health_score"), "product_id", "_metadata.row_index")


def select_top_and_bottom(scores: DataFrame, n: int = 10) -> DataFrame:
    """Return the top and bottom ``n`` scores, breaking ties by lowest product ID.

    Each task shuffles only its local top and bottom rows.
    """
    stacked = scores.selectExpr(
        "*",
        "stack(2, 'top', -health_score, 'bottom', health_score) as (side, distance)",
    )
    position = row_number().over(
        Window.partitionBy("side").orderBy("distance", "product_id")
    )
    return stacked.select(
        "side", position.alias("position"), "product_id", "health_score"
    ).where(f"position <= {n}")


def top_bottom_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten and bottom ten products by health score."""
    return select_top_and_bottom(compute_health_scores(_read_kpis(spark, data_dir)))


def compute_percent_ranks(kpis: DataFrame) -> DataFrame:
    """Compute the sales, rating and return percent ranks, both catalogue-wide and within each category."""
    rankings = {**_build_rankings(), **_build_rankings("category", prefix="category_")}
    rank_cols = [
        (
            1 - percent_rank(name)
            if ranking.by == "return_rate"
            else percent_rank(name)
        ).alias(f"{name}_rank")
        for name, ranking in rankings.items()
    ]
    return with_ranks(_select_health_metrics(kpis, "category"), rankings).select(
        "product_id", "category", *rank_cols
    )


def product_percent_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three component ranks of each health score, overall and within the product's category.

    They show whether a low score is due to sales, rating or returns, and whether it is typical for the category.
    """
    return compute_percent_ranks(_read_kpis(spark, data_dir))


def compare_scenarios(
    kpis: DataFrame,
    scenarios: Mapping[str, HealthWeights] = SCENARIOS,
    baseline: str = "standard",
) -> DataFrame:
    """Score and rank each row with sales under every weighting scenario, with its rank change from the baseline."""
    scenario_structs = [
        struct(
            lit(name).alias("scenario"), _weighted_score(weights).alias("health_score")
        )
        for name, weights in scenarios.items()
    ]
    scores = materialize(
        with_ranks(_select_health_metrics(kpis), _build_rankings()).select(
            "product_id",
            _weighted_score(scenarios[baseline]).alias("baseline_score"),
            inline(array(*scenario_structs)),
        )
    )

    # There are at most 10,001 distinct scores, which bounds the size of the window partitions and the broadcasts.
    rank = expr(
        "sum(count) over (partition by scenario order by health_score desc) - count + 1"
    )
    score_ranks = (
        scores.groupBy("scenario", "health_score")
        .count()
        .withColumn("place", rank)
        .drop("count")
    )
    baseline_ranks = score_ranks.where(col("scenario") == baseline).selectExpr(
        "health_score as baseline_score", "place as baseline_place"
    )
    return (
        scores.join(broadcast(score_ranks), ["scenario", "health_score"])
        .join(broadcast(baseline_ranks), "baseline_score")
        .selectExpr(
            "scenario",
            "product_id",
            "health_score",
            "place",
            "baseline_place - place as places_gained",
        )
    )


def health_score_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the health ranking changes when growth or quality is weighted more heavily.

    Returns each product's score and rank (``place``) under each of :data:`SCENARIOS`. Tied scores share a rank.
    """
    return compare_scenarios(_read_kpis(spark, data_dir))


def compute_month_end_scores(
    events: DataFrame, products: DataFrame, weights: HealthWeights = STANDARD_WEIGHTS
) -> DataFrame:
    """Compute health scores as of the end of each month that has events, in a single pass over the events."""
    # Other event types are only needed for the list of months, so they collapse to one null-product row per month.
    product_key = when(is_event_type(PURCHASE, RETURN), col("product_id")).alias(
        "product_id"
    )
    metric_cols = ["total_revenue_cents", "units_sold", "returns"]
    monthly = events.groupBy(product_key, utc_month().alias("month")).agg(
        *sales_aggregates()
    )
    monthly, observed_metrics = materialize_with_metrics(
        monthly.select("product_id", "month", *metric_cols),
        months=collect_set("month").cast("array<string>"),
    )

    product_window = window_by("product_id").orderBy("month")
    running_totals = {name: F.sum(name).over(product_window) for name in metric_cols}
    cumulative = convert_cents_to_currency(
        monthly.withColumns(
            {**running_totals, "next_change": lead("month").over(product_window)}
        )
    )
    forward_fill_months = F.filter(
        lit(observed_metrics["months"]).cast("array<date>"),
        lambda month: (month >= col("month"))
        & (isnull("next_change") | (month < col("next_change"))),
    )
    ratings = products.selectExpr("product_id", "avg_rating as average_customer_rating")
    kpis = ratings.join(cumulative, "product_id").withColumn(
        "month_start", explode(forward_fill_months)
    )
    ranked = with_ranks(
        _select_health_metrics(kpis, "month_start"), _build_rankings("month_start")
    )
    return ranked.select(
        "month_start", "product_id", _weighted_score(weights).alias("health_score")
    )


def health_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's monthly health score, based on the events up to the end of that month."""
    return compute_month_end_scores(
        read_events(spark, data_dir), read_products(spark, data_dir)
    )
