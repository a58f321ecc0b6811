"""DuckDB reference queries that tests compare with the final output of the Spark streaming jobs."""

from tillwise.ingest.sql import EVENTS_OF_BOTH_FEEDS, VALID_MESSAGES
from tillwise.plans.sql.common import AMOUNT, CATEGORIES, DAY, HOUR, PURCHASES
from tillwise.plans.sql.trending import DAILY_VIEWS, TRENDING_SCORE

EVENT_STREAM_INGEST = f"select * from {VALID_MESSAGES}"

STREAM_EVENT_DEDUP = "select distinct * from live_events"

STREAM_HOURLY_REVENUE = f"""
select {HOUR} as sale_hour, sum(amount)::double as total_revenue, count(*) as purchases from {PURCHASES} group by 1
"""

STREAM_DAILY_REVENUE = f"""
select {DAY} as sale_date, sum({AMOUNT})::double as total_revenue, count(*) as purchases
from (
    select distinct event_id, event_timestamp, sale_price, quantity from {VALID_MESSAGES} where event_type = 'purchase'
)
group by 1
"""

STREAM_DAILY_PRODUCT_VIEWS = DAILY_VIEWS

STREAM_TRENDING_SCORE = TRENDING_SCORE

STREAM_CATEGORY_SLIDING_REVENUE = f"""
select time_bucket(interval 15 minute, event_timestamp) - to_minutes(15 * slides) as window_start, category,
    window_start + interval 60 minute as window_end, count(*) as purchases,
    coalesce(sum(quantity), 0)::bigint as units_sold, coalesce(sum(amount), 0)::double as total_revenue
from {PURCHASES} left join {CATEGORIES} using (product_id), range(4) earlier(slides)
group by 1, 2
"""

STREAM_CART_ABANDONMENT = f"""
select distinct event_id, session_id, user_id, product_id, event_timestamp as carted_at,
    ({AMOUNT})::double as cart_value
from live_events a
where event_type = 'add_to_cart' and session_id is not null and product_id is not null and not exists (
    select 1 from {PURCHASES} p
    where p.session_id = a.session_id and p.product_id = a.product_id
        and p.event_timestamp between a.event_timestamp and a.event_timestamp + interval 60 minute
)
"""

STREAM_USER_VISITS = f"""
with gaps as (
    select *, epoch_us(event_timestamp) - epoch_us(lag(event_timestamp) over timeline) > 1800000000 as follows_gap
    from live_events where user_id is not null window timeline as (partition by user_id order by event_timestamp)
), numbered as (
    select *, count(*) filter (follows_gap) over (partition by user_id order by event_timestamp) as visit from gaps
)
select user_id, min(event_timestamp) as started_at, max(event_timestamp) as ended_at, count(*) as events,
    count(*) filter (event_type = 'purchase') as purchases,
    coalesce(sum({AMOUNT}) filter (event_type = 'purchase'), 0)::double as revenue
from numbered group by user_id, visit
"""

STREAM_PRICE_DROP_ALERTS = """
select distinct event_id, product_id, event_timestamp, sale_price,
    min(sale_price) over (
        partition by product_id order by epoch_us(event_timestamp) range between unbounded preceding and 1 preceding
    ) as previous_low,
    (previous_low - sale_price) / previous_low as drop_ratio
from live_events where event_type in ('add_to_cart', 'purchase') and product_id is not null and sale_price > 0
qualify sale_price < previous_low
"""

LIVE_REPORTS_FROM_EVENT_TABLE = f"""
with live_events as materialized {EVENTS_OF_BOTH_FEEDS}
select 'daily_revenue' as report, date_trunc('day', event_timestamp) as period_start, null as product_id,
    count(*) as events, sum(amount)::double as total_revenue
from {PURCHASES} group by 2
union all
select 'hourly_revenue', {HOUR}, null, count(*), sum(amount)::double from {PURCHASES} group by 2
union all
select 'daily_product_views', date_trunc('day', event_timestamp), product_id, count(*), null
from live_events where event_type = 'product_view' group by 2, 3
"""
