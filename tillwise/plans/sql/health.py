"""SQL for :mod:`tillwise.plans.health`."""

from tillwise.plans.sql.common import AMOUNT, MONTH

_TOTALS = f"""
    coalesce(sum({AMOUNT}) filter (event_type = 'purchase'), 0) as revenue,
    sum(quantity) filter (event_type = 'purchase') as units,
    count(*) filter (event_type = 'return_item') / units as return_rate
"""

_PRODUCT_METRICS = f"""(
    select * from products join (select product_id, {_TOTALS} from live_events group by 1) using (product_id)
    where units > 0
)"""


def _build_health_score_sql(
    partition_clause: str = "",
    sales_weight: str = "50",
    rating_weight: str = "30",
    low_returns_weight: str = "20",
) -> str:
    rank_denominator = f"greatest(count(*) over ({partition_clause}) - 1, 1)"
    return f"""round(100 * (
        {sales_weight} * (rank() over ({partition_clause} order by revenue) - 1)
        + {rating_weight} * (rank() over ({partition_clause} order by avg_rating nulls first) - 1)
        + {low_returns_weight} * ({rank_denominator} - rank() over ({partition_clause} order by return_rate) + 1)
    ) / {rank_denominator}) / 100"""


PRODUCT_HEALTH_SCORE = f"""
select product_id, {_build_health_score_sql()} as health_score, revenue::double as total_revenue,
    avg_rating as average_customer_rating, return_rate
from {_PRODUCT_METRICS}
"""

TOP_BOTTOM_PRODUCTS = f"""
select side, (row_number() over (partition by side order by direction * health_score, product_id))::int as position,
    product_id, health_score
from ({PRODUCT_HEALTH_SCORE}), (values ('top', -1), ('bottom', 1)) sides(side, direction)
qualify position <= 10
"""

PRODUCT_PERCENT_RANKS = f"""
select product_id, category,
    percent_rank() over (order by revenue) as sales_rank,
    percent_rank() over (order by avg_rating nulls first) as rating_rank,
    1 - percent_rank() over (order by return_rate) as return_rank,
    percent_rank() over (partition by category order by revenue) as category_sales_rank,
    percent_rank() over (partition by category order by avg_rating nulls first) as category_rating_rank,
    1 - percent_rank() over (partition by category order by return_rate) as category_return_rank
from {_PRODUCT_METRICS}
"""

HEALTH_SCORE_SCENARIOS = f"""
with scores as (
    select scenario, row_id, product_id, {_build_health_score_sql("partition by scenario", "a", "b", "c")} as health_score
    from (select *, row_number() over () as row_id from {_PRODUCT_METRICS}),
        (values ('standard', 50, 30, 20), ('growth', 70, 20, 10), ('quality', 20, 40, 40)) weights(scenario, a, b, c)
), placed as (
    select *, rank() over (partition by scenario order by health_score desc) as place from scores
)
select scenario, product_id, health_score, place,
    max(place) filter (scenario = 'standard') over (partition by row_id) - place as places_gained
from placed
"""

HEALTH_SCORE_HISTORY = f"""
with standing as (
    select month_start, product_id, {_TOTALS}
    from (select distinct {MONTH} as month_start from live_events) join live_events on {MONTH} <= month_start
    group by 1, 2
)
select month_start, product_id, {_build_health_score_sql("partition by month_start")} as health_score
from products join standing using (product_id) where units > 0
"""
