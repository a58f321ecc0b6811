"""SQL for :mod:`tillwise.plans.attribution`."""

from tillwise.plans.sql.common import PURCHASES

SOURCE_ATTRIBUTION = f"""
with visits as (
    select user_id, session_id, event_timestamp as visited_at, source from live_events where session_id is not null
    qualify row_number() over (partition by user_id, session_id order by event_timestamp, event_id) = 1
), sales as (
    select event_id, user_id, event_timestamp, sum(amount) as revenue from {PURCHASES}
    where amount is not null group by 1, 2, 3
), touches as (
    select source, revenue, count(*) over (partition by event_id) as touch_count,
        row_number() over (partition by event_id order by visited_at, session_id) as touch
    from sales join visits using (user_id)
    where visited_at between event_timestamp - interval 168 hour and event_timestamp
)
select source, coalesce(sum(revenue) filter (touch = 1), 0)::double as first_touch_revenue,
    coalesce(sum(revenue) filter (touch = touch_count), 0)::double as last_touch_revenue,
    sum(revenue::double / touch_count) as linear_revenue
from touches group by 1
"""
