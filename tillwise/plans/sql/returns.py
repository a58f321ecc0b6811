"""SQL for :mod:`tillwise.plans.returns`."""

from tillwise.plans.sql.common import AMOUNT, CATEGORIES, PURCHASES

RETURNS_BY_CATEGORY = f"""
select category, coalesce(sum(quantity) filter (not returned), 0)::bigint as units_sold,
    count(*) filter (returned) as return_events,
    coalesce(sum(abs(quantity)) filter (returned), 0)::bigint as units_returned,
    coalesce(sum({AMOUNT} * sign(quantity)) filter (returned), 0)::double as returned_value,
    case when units_sold > 0 then return_events / units_sold end as return_rate
from (select *, event_type = 'return_item' as returned from live_events) left join {CATEGORIES} using (product_id)
where event_type in ('purchase', 'return_item')
group by 1
"""

RETURN_LAG = f"""
select r.event_id, r.user_id, r.product_id, r.event_timestamp as returned_at, p.event_id as purchase_event_id,
    p.event_timestamp as purchased_at, (epoch_us(r.event_timestamp) - epoch_us(p.event_timestamp)) / 1e6 as lag_seconds
from (select * from live_events where event_type = 'return_item') r
left join {PURCHASES} p
    on p.user_id = r.user_id and p.product_id = r.product_id and p.event_timestamp <= r.event_timestamp
qualify row_number() over (partition by r.event_id order by p.event_timestamp desc, p.event_id) = 1
"""
