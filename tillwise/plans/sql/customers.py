"""SQL for :mod:`tillwise.plans.customers`."""

from tillwise.plans.sql.common import PURCHASES, WEEK

REPEAT_CUSTOMERS = f"""
with placed as (
    select user_id, min(event_timestamp) as ordered_at, sum(amount) as revenue from {PURCHASES}
    where user_id is not null and session_id is not null group by user_id, session_id
)
select user_id, count(*) as orders, count(*) > 1 as is_repeat, coalesce(sum(revenue), 0)::double as total_revenue,
    min(ordered_at) as first_order_at, max(ordered_at) as last_order_at,
    (epoch_us(last_order_at) - epoch_us(first_order_at)) / 8.64e10 / nullif(count(*) - 1, 0) as mean_days_between,
    ((select max(ordered_at)::date from placed) - max(ordered_at)::date)::int as days_since_last_order
from placed group by 1
"""

REPEAT_CUSTOMER_COHORTS = f"""
with sales as (
    select user_id, amount, {WEEK} as sale_week, min({WEEK}) over (partition by user_id) as cohort_week
    from {PURCHASES} where user_id is not null
)
select cohort_week, ((sale_week - cohort_week) // 7)::int as weeks_since, cohort_size,
    count(distinct user_id) as buyers, buyers / cohort_size as retention, coalesce(sum(amount), 0)::double as revenue
from sales join (select cohort_week, count(distinct user_id) as cohort_size from sales group by 1) using (cohort_week)
group by 1, 2, 3
"""
