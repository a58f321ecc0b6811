"""SQL for :mod:`tillwise.plans.catalog`."""

from tillwise.plans.sql.common import PURCHASES

PRODUCT_TIERS = f"""
select *, avg(units_sold) over (partition by tier) as tier_mean_units from (
    select product_id, category,
        case when review_count between 1000 and 7500 and avg_rating between 4.3 and 4.9 then 'bestseller'
            when review_count between 800 and 4000 and avg_rating between 2.5 and 3.5 then 'bad_product'
            when review_count between 50 and 800 and avg_rating between 3.6 and 4.6 then 'average'
            when review_count between 0 and 50 and avg_rating between 3.0 and 4.9 then 'new_or_niche'
            else 'unclassified' end as tier,
        coalesce(units, 0)::bigint as units_sold
    from products left join (select product_id, sum(quantity) as units from {PURCHASES} group by 1) using (product_id)
)
"""

REVIEW_GAP = """
select product_id, reviews, low_reviews, event_rating, avg_rating as catalog_rating,
    event_rating - avg_rating as rating_gap
from products join (
    select product_id, count(*) as reviews, count(*) filter (rating in (1, 2)) as low_reviews,
        avg(rating) as event_rating
    from live_events where event_type = 'submit_review' and rating between 1 and 5 group by 1
) using (product_id)
"""

OUT_OF_STOCK_FAILURES = """
select product_id, count(*) as attempts, count(*) filter (failed) as failures, failures / attempts as failure_rate,
    count(distinct session_id) filter (failed) as failed_sessions,
    max(event_timestamp) filter (failed) as last_failure_at,
    (select bool_or(in_stock) from products where products.product_id = adds.product_id) as in_stock
from (select *, event_type = 'add_to_cart_failure' as failed from live_events) adds
where event_type in ('add_to_cart', 'add_to_cart_failure') and product_id is not null
group by 1
"""

CATALOG_ID_CONFLICTS = f"""
select product_id, count(*) as row_count,
    count(distinct (product_name, category, regular_price, avg_rating, review_count, in_stock)) as distinct_rows,
    count(distinct category) as categories, min(regular_price) as min_price, max(regular_price) as max_price,
    coalesce(revenue, 0)::double as total_revenue, ((count(*) - 1) * coalesce(revenue, 0))::double as overstated_revenue
from products left join (select product_id, sum(amount) as revenue from {PURCHASES} group by 1) using (product_id)
group by product_id, revenue having count(*) > 1
"""
