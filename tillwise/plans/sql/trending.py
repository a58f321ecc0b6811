"""SQL for :mod:`tillwise.plans.trending`."""

from tillwise.plans.sql.common import DAY

DAILY_VIEWS = f"""
select {DAY} as view_date, product_id, count(*) as view_count
from live_events where event_type = 'product_view' group by 1, 2
"""

TRENDING_HISTORY = f"""
select product_id, view_date, view_count,
    avg(view_count) over (days rows 6 preceding) as seven_day_avg_views,
    avg(view_count) over (days rows 27 preceding) as twenty_eight_day_avg_views,
    seven_day_avg_views / twenty_eight_day_avg_views as trending_score,
    seven_day_avg_views > twenty_eight_day_avg_views as trending_up
from ({DAILY_VIEWS}) where product_id in (select product_id from products)
window days as (partition by product_id order by view_date)
"""

TRENDING_SCORE = f"""
select product_id, product_name, view_date, trending_score, seven_day_avg_views, twenty_eight_day_avg_views
from ({TRENDING_HISTORY})
join (select product_id, min(product_name) as product_name from products group by 1) using (product_id)
qualify view_date = max(view_date) over (partition by product_id)
"""

TRENDING_CALENDAR = f"""
select product_id, as_of_date,
    coalesce(sum(view_count) filter (view_date > as_of_date - 7), 0) / 7 as seven_day_avg_views,
    sum(view_count) / 28 as twenty_eight_day_avg_views,
    seven_day_avg_views / twenty_eight_day_avg_views as trending_score
from (select *, max(view_date) over () as as_of_date from ({DAILY_VIEWS}))
where view_date > as_of_date - 28 and product_id in (select product_id from products)
group by 1, 2
"""
