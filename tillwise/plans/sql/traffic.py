"""SQL for :mod:`tillwise.plans.traffic`."""

from tillwise.plans.sql.common import AMOUNT

_REVENUE = f"coalesce(sum({AMOUNT}) filter (event_type = 'purchase'), 0)"

SESSION_SUMMARY = f"""
select session_id,
    first(user_id order by event_timestamp, event_id) filter (user_id is not null) as user_id,
    first(source order by event_timestamp, event_id) filter (source is not null) as source,
    min(event_timestamp) as started_at, max(event_timestamp) as ended_at, count(*) as events,
    count(*) filter (event_type = 'product_view') as views, count(*) filter (event_type = 'add_to_cart') as cart_adds,
    count(*) filter (event_type = 'add_to_cart_failure') as failed_adds,
    count(*) filter (event_type = 'purchase') as purchases, count(*) filter (event_type = 'submit_review') as reviews,
    count(*) filter (event_type = 'return_item') as returns, {_REVENUE}::double as revenue
from live_events where session_id is not null group by 1
"""

SEASONALITY_PROFILE = f"""
select (cell // 24)::int as weekday, (cell % 24)::int as hour_of_day, count(event_id) as events,
    count(distinct session_id) as sessions, count(*) filter (event_type = 'purchase') as purchases,
    {_REVENUE}::double as revenue, count(event_id) / nullif((select count(*) from live_events), 0) as event_share
from range(168) cells(cell) left join live_events on cell = (isodow(event_timestamp) - 1) * 24 + hour(event_timestamp)
group by cell
"""

SOURCE_MIX = f"""
select source, count(distinct user_id) as users, count(distinct session_id) as sessions,
    count(distinct session_id) filter (event_type = 'purchase') as buying_sessions,
    buying_sessions / nullif(sessions, 0) as conversion_rate, {_REVENUE}::double as revenue,
    revenue / nullif(sum({_REVENUE}) over (), 0)::double as revenue_share
from live_events group by 1
"""
