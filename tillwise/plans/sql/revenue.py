"""SQL for :mod:`tillwise.plans.revenue`."""

from tillwise.plans.sql.common import AMOUNT, CATEGORIES, DAY, HOUR, MONTH, PURCHASES

DAILY_REVENUE = f"select {DAY} as sale_date, sum(amount)::double as total_revenue from {PURCHASES} group by 1"

HOURLY_REVENUE = f"select {HOUR} as sale_hour, sum(amount)::double as total_revenue from {PURCHASES} group by 1"

NET_REVENUE_DAILY = f"""
with days as (
    select {DAY} as event_date,
        coalesce(sum({AMOUNT}) filter (event_type = 'purchase'), 0) as gross,
        coalesce(sum({AMOUNT} * sign(quantity)) filter (event_type = 'return_item'), 0) as returned
    from live_events where event_type in ('purchase', 'return_item') group by 1
)
select event_date, gross::double as gross_revenue, returned::double as returned_value,
    (gross - returned)::double as net_revenue,
    (sum(gross - returned) over (order by event_date))::double as cumulative_net_revenue
from days
"""

REVENUE_CUBE = f"""
select grouping(sale_month, category, source, on_sale)::int as rolled_up, sale_month, category, source, on_sale,
    coalesce(sum(amount), 0)::double as total_revenue, coalesce(sum(quantity), 0)::bigint as units_sold,
    count(distinct session_id) as orders, count(distinct user_id) as buyers
from (select *, {MONTH} as sale_month from {PURCHASES} left join {CATEGORIES} using (product_id))
group by cube (sale_month, category, source, on_sale)
having count(*) > 0
"""

REVENUE_CONCENTRATION = f"""
with sellers as (
    select product_id, sum(amount) as revenue from {PURCHASES}
    where product_id is not null group by 1 having sum(amount) > 0
), running as (
    select *, row_number() over best as position, sum(revenue) over best as so_far, sum(revenue) over () as overall
    from sellers window best as (order by revenue desc, product_id)
)
select product_id, position, revenue::double as total_revenue, so_far::double / overall::double as cumulative_share,
    case when (so_far - revenue) * 100 < overall * 80 then 'A'
        when (so_far - revenue) * 100 < overall * 95 then 'B' else 'C' end as abc_class
from running
"""
