"""SQL for :mod:`tillwise.plans.quality`."""

from tillwise.plans.sql.common import AMOUNT, DAY, HOUR

_FAILED_ROW_COUNT_EXPRS = {
    "live_events": {
        "repeated_event": "count(*) - count(distinct event_id)",
        "unknown_event_type": """count(*) filter (event_type not in
            ('product_view', 'add_to_cart', 'add_to_cart_failure', 'purchase', 'submit_review', 'return_item'))""",
        "missing_user": "count(*) - count(user_id)",
        "missing_session": "count(*) - count(session_id)",
        "missing_product": "count(*) - count(product_id)",
        "orphan_product": "count(product_id) filter (product_id not in (select product_id from products))",
        "missing_price": """count(*) filter (
            sale_price is null and event_type in ('add_to_cart', 'purchase', 'return_item'))""",
        "bad_quantity": "count(*) filter (sign(quantity) is distinct from if(event_type = 'return_item', -1, 1))",
        "bad_rating": "count(*) filter (event_type = 'submit_review' and coalesce(rating, 0) not between 1 and 5)",
        "future_timestamp": "count(*) filter (event_timestamp > received_at)",
    },
    "products": {
        "repeated_product_id": "count(*) - count(distinct product_id)",
        "bad_regular_price": "count(*) filter (coalesce(regular_price, 0) <= 0)",
    },
}

QUALITY_REPORT = "\nunion all\n".join(
    f"select '{table}' as table_name, '{check}' as check_name, {count_expr} as failed_rows, count(*) as total_rows"
    f" from {table}"
    for table, checks in _FAILED_ROW_COUNT_EXPRS.items()
    for check, count_expr in checks.items()
)

ARRIVAL_LATENESS = f"""
with delays as (
    select {DAY} as event_date, (epoch_us(received_at) - epoch_us(event_timestamp)) / 1e6 as delay,
        count(*) over (partition by event_date order by delay) as not_above,
        count(*) over (partition by event_date) as day_rows
    from live_events
)
select event_date, count(*) as events, count(*) filter (delay < 0) as early_events,
    count(*) filter (delay > 3600) as over_one_hour, count(*) filter (delay > 86400) as over_one_day,
    min(delay) filter (100 * not_above >= 50 * day_rows) as median_delay,
    min(delay) filter (100 * not_above >= 99 * day_rows) as p99_delay, max(delay) as max_delay
from delays group by 1
"""

FEED_OUTAGES = f"""
with judged as (
    select *, {HOUR} as hour, epoch_us(received_at) - epoch_us(event_timestamp) > 3600000000 as is_late,
        avg(is_late::int) over (partition by event_type, hour) > 0.5 as is_held_back
    from live_events
), punctual as (
    select distinct event_type as kind, hour as punctual_hour from judged where not is_held_back
)
select event_type, min(hour) as first_hour, max(hour) as last_hour, count(*) filter (is_late) as late_events,
    coalesce(sum({AMOUNT}) filter (is_late and event_type = 'purchase'), 0)::double as late_revenue,
    max(received_at) as last_received_at, late_events < 5 as is_minor
from (select * from judged where is_held_back) asof left join punctual on event_type = kind and hour > punctual_hour
group by event_type, punctual_hour
"""
