"""SQL for :mod:`tillwise.plans.kpis`."""

from tillwise.plans.sql.common import AMOUNT, CATEGORIES, PURCHASES, WEEK

PRODUCT_KPIS = f"""
with sales as (
    select product_id, sum(amount) as revenue, sum(quantity) as units, avg(sale_price) as price,
        coalesce(sum(quantity) filter (on_sale), 0) as discounted, count(distinct session_id) as orders
    from {PURCHASES} group by 1
), viewed as (
    select product_id, count(*) as views from live_events where event_type = 'product_view' group by 1
)
select product_id, product_name, category, coalesce(revenue, 0)::double as total_revenue,
    coalesce(units, 0)::bigint as units_sold, price as average_selling_price, avg_rating as average_customer_rating,
    orders / views as view_to_sale_conversion_rate, discounted / nullif(units, 0) as discount_effectiveness_ratio
from products left join sales using (product_id) left join viewed using (product_id)
"""

KPIS_BY_CATEGORY = f"""
select category, {WEEK} as week_start, count(*) filter (not bought) as views,
    count(distinct product_id) filter (bought) as products_sold,
    count(distinct (product_id, session_id)) filter (bought and session_id is not null) as product_orders,
    coalesce(sum(quantity) filter (bought), 0)::bigint as units_sold,
    coalesce(sum({AMOUNT}) filter (bought), 0)::double as total_revenue,
    avg(sale_price) filter (bought) as average_selling_price,
    case when products_sold > 0 then product_orders / nullif(views, 0) end as view_to_sale_conversion_rate
from (select *, event_type = 'purchase' as bought from live_events) join {CATEGORIES} using (product_id)
where event_type in ('product_view', 'purchase')
group by 1, 2
"""
