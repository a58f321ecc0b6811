"""SQL for :mod:`tillwise.plans.carts`."""

from tillwise.plans.sql.common import AMOUNT, PURCHASES

ABANDONED_SESSIONS = f"""
select session_id, min(user_id) as user_id, count(*) as cart_adds, count(distinct product_id) as cart_products,
    coalesce(sum(quantity), 0)::bigint as cart_units, coalesce(sum({AMOUNT}), 0)::double as cart_value,
    max(event_timestamp) as last_add_at
from live_events anti join {PURCHASES} using (session_id)
where event_type = 'add_to_cart' and session_id is not null
group by 1
"""

REPEAT_AFTER_ABANDON = f"""
with abandoned as (
    select user_id, session_id, product_id, min(event_timestamp) as carted_at
    from live_events anti join {PURCHASES} using (session_id, product_id)
    where event_type = 'add_to_cart' group by 1, 2, 3
)
select a.*, p.session_id as purchase_session_id, p.event_timestamp as purchased_at, p.sale_price,
    (epoch_us(p.event_timestamp) - epoch_us(carted_at)) / 3.6e9 as hours_to_purchase
from abandoned a join {PURCHASES} p
    on p.user_id = a.user_id and p.product_id = a.product_id
    and p.session_id != a.session_id and p.event_timestamp > carted_at
qualify row_number() over (
    partition by a.user_id, a.session_id, a.product_id order by p.event_timestamp, p.event_id
) = 1
"""

STOCKOUT_SUBSTITUTES = f"""
with stockouts as (
    select session_id, product_id as failed_product_id, min(event_timestamp) as failed_at from live_events
    where event_type = 'add_to_cart_failure' and session_id is not null and product_id is not null group by 1, 2
), choices as (
    select s.session_id, failed_product_id, a.product_id
    from stockouts s left join (select * from live_events where event_type = 'add_to_cart') a
        on a.session_id = s.session_id and a.product_id != failed_product_id and a.event_timestamp > failed_at
    qualify row_number() over (partition by s.session_id, failed_product_id order by a.event_timestamp, a.event_id) = 1
)
select failed_product_id, product_id as substitute_product_id, count(*) as sessions,
    count(bought) as purchased_sessions, count(*) / sum(count(*)) over (partition by failed_product_id) as share
from choices
left join (select distinct session_id, product_id, true as bought from {PURCHASES}) using (session_id, product_id)
group by 1, 2
"""
