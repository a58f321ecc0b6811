"""SQL for :mod:`tillwise.plans.dashboard`."""

from tillwise.plans.sql.common import DAY
from tillwise.plans.sql.health import PRODUCT_HEALTH_SCORE
from tillwise.plans.sql.kpis import PRODUCT_KPIS
from tillwise.plans.sql.trending import TRENDING_SCORE

DASHBOARD_PRODUCT_EXTRACT = f"""
with scores as (
    select distinct product_id as scored_id, average_customer_rating as rating, health_score
    from ({PRODUCT_HEALTH_SCORE})
), funnel as (
    select product_id, count(*) filter (event_type = 'product_view') as views,
        count(*) filter (event_type = 'add_to_cart') as cart_adds,
        count(*) filter (event_type = 'purchase') as purchases
    from live_events group by 1
)
select product_id, product_name, category, total_revenue, units_sold, view_to_sale_conversion_rate,
    discount_effectiveness_ratio, health_score, trending_score,
    coalesce(views, 0) as views, coalesce(cart_adds, 0) as cart_adds, coalesce(purchases, 0) as purchases
from ({PRODUCT_KPIS})
left join (select product_id, trending_score from ({TRENDING_SCORE})) using (product_id)
left join funnel using (product_id)
left join scores on scored_id = product_id and rating is not distinct from average_customer_rating
"""


def _build_filtered_extract_sql(
    name: str, event_filter: str = "true", product_filter: str = "true"
) -> str:
    return f"""select '{name}' as selection, * exclude (scored_id, rating) from (
        with live_events as (select * from all_events where {event_filter}),
            products as (select * from all_products where {product_filter})
        select * from ({PRODUCT_KPIS}) left join (
            select distinct product_id as scored_id, average_customer_rating as rating, return_rate, health_score
            from ({PRODUCT_HEALTH_SCORE})
        ) on scored_id = product_id and rating is not distinct from average_customer_rating
    )"""


_SPRING_FULL_PRICE_FILTER = (
    f"{DAY} between '2025-04-01' and '2025-05-31' and not on_sale"
)

DASHBOARD_FILTERED_PRODUCTS = f"""
with all_events as (select * from live_events), all_products as (select * from products)
{_build_filtered_extract_sql("all")}
union all {_build_filtered_extract_sql("june", f"{DAY} between '2025-06-01' and '2025-06-30'")}
union all {_build_filtered_extract_sql("discounted", "on_sale")}
union all {_build_filtered_extract_sql("spring_earbuds", _SPRING_FULL_PRICE_FILTER, "category = 'Earbuds'")}
"""
