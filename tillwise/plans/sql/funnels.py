"""SQL for :mod:`tillwise.plans.funnels`."""

from tillwise.plans.sql.common import CATEGORIES

FUNNEL_BY_CATEGORY = f"""
select category, count(*) filter (event_type = 'product_view') as viewed,
    count(*) filter (event_type = 'add_to_cart') as carted, count(*) filter (event_type = 'purchase') as purchased,
    carted / nullif(viewed, 0) as cart_rate, purchased / nullif(carted, 0) as purchase_rate,
    purchased / nullif(viewed, 0) as overall_rate
from (select distinct session_id, product_id, event_type from live_events) left join {CATEGORIES} using (product_id)
where session_id is not null and product_id is not null and event_type in ('product_view', 'add_to_cart', 'purchase')
group by 1
"""

_ORDERED_STEPS = """
with seen as (
    select * from live_events where event_type = 'product_view' and product_id is not null and session_id is not null
), added as (
    select * from live_events a where event_type = 'add_to_cart' and exists (
        select 1 from seen v
        where v.session_id = a.session_id and v.product_id = a.product_id and v.event_timestamp <= a.event_timestamp)
), bought as (
    select * from live_events p where event_type = 'purchase' and exists (
        select 1 from added a
        where a.session_id = p.session_id and a.product_id = p.product_id and a.event_timestamp <= p.event_timestamp)
), sessions as (
    select session_id, source from live_events
    qualify row_number() over (partition by session_id order by event_timestamp, event_id) = 1
)
select source, count(*) as viewed, count(*) filter (session_id in (select session_id from added)) as carted,
    count(*) filter (session_id in (select session_id from bought)) as purchased
from sessions where session_id in (select session_id from seen) group by 1
"""

ORDERED_FUNNEL_BY_SOURCE = f"""
select *, carted / viewed as cart_rate, purchased / nullif(carted, 0) as purchase_rate from ({_ORDERED_STEPS})
"""
