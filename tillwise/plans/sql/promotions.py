"""SQL for :mod:`tillwise.plans.promotions`."""

from tillwise.plans.sql.common import AMOUNT, CATEGORIES, DAY, PURCHASES

KPIS_BY_DISCOUNT_PERIOD = f"""
select period_id, product_id, count(*) filter (not bought) as views,
    count(distinct session_id) filter (bought) as orders,
    coalesce(sum(quantity) filter (bought), 0)::bigint as units_sold,
    coalesce(sum({AMOUNT}) filter (bought), 0)::double as total_revenue,
    case when bool_or(bought) then orders / nullif(views, 0) end as view_to_sale_conversion_rate,
    coalesce(sum(quantity) filter (bought and on_sale), 0) / nullif(units_sold, 0) as discount_effectiveness_ratio
from (select *, event_type = 'purchase' as bought from live_events) join {CATEGORIES} own using (product_id)
join discount_periods period
    on {DAY} between start_date and end_date and (period.category is null or period.category = own.category)
where event_type in ('product_view', 'purchase')
group by 1, 2
"""

DISCOUNT_PERIOD_UPLIFT = f"""
with sales as (select *, {DAY} as sale_date from {PURCHASES} left join {CATEGORIES} using (product_id))
select period_id,
    coalesce(sum(quantity) filter (sale_date >= start_date), 0) / (end_date - start_date + 1) as daily_units,
    coalesce(sum(quantity) filter (sale_date < start_date), 0) / 14 as baseline_units,
    case when baseline_units > 0 then daily_units / baseline_units end as unit_uplift,
    coalesce(sum(amount) filter (sale_date >= start_date), 0)::double / (end_date - start_date + 1) as daily_revenue,
    coalesce(sum(amount) filter (sale_date < start_date), 0)::double / 14 as baseline_revenue,
    case when baseline_revenue > 0 then daily_revenue / baseline_revenue end as revenue_uplift
from discount_periods period left join sales
    on sale_date between start_date - 14 and end_date and (period.category is null or period.category = sales.category)
where end_date >= start_date
group by period_id, start_date, end_date
"""
