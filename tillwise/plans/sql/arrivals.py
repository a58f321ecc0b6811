"""SQL for :mod:`tillwise.plans.arrivals`, under the default schedule of three runs."""

from tillwise.plans.sql.common import AMOUNT, HOUR, PURCHASES
from tillwise.plans.sql.incremental import FIRST_VISIBLE_RUN

HOURLY_REVENUE_RESTATEMENT = f"""
select {HOUR} as sale_hour, sum(amount)::double as total_revenue, count(*) as purchases,
    min({FIRST_VISIBLE_RUN}) as first_run, max({FIRST_VISIBLE_RUN}) as last_run
from {PURCHASES} group by 1
"""

PRODUCT_KPIS_MERGE = f"""
select product_id, coalesce(sum({AMOUNT}) filter (bought), 0)::double as total_revenue,
    coalesce(sum(quantity) filter (bought), 0)::bigint as units_sold,
    count(distinct session_id) filter (bought) as number_of_orders, count(*) filter (not bought) as number_of_views,
    case when bool_or(bought) then number_of_orders / nullif(number_of_views, 0) end as view_to_sale_conversion_rate,
    max({FIRST_VISIBLE_RUN}) as last_run
from (select *, event_type = 'purchase' as bought from live_events)
where event_type in ('product_view', 'purchase') and product_id is not null
group by 1
"""
