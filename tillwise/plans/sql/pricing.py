"""SQL for :mod:`tillwise.plans.pricing`."""

from tillwise.plans.sql.common import CATEGORIES, DAY, PURCHASES

PRICE_DROPS = f"""
with cheapest as (
    select product_id, {DAY} as sale_date, sale_price, on_sale from {PURCHASES} where product_id is not null
    qualify sale_price = min(sale_price) over (partition by product_id, sale_date)
), days as (
    select product_id, sale_date, sale_price as low_price, coalesce(bool_or(on_sale), false) as on_sale
    from cheapest group by 1, 2, 3
)
select product_id, sale_date, low_price, lag(sale_date) over sold as previous_date,
    lag(low_price) over sold as previous_price,
    (previous_price - low_price) / nullif(previous_price, 0) as drop_ratio, on_sale
from days window sold as (partition by product_id order by sale_date)
qualify low_price < previous_price
"""

DISCOUNT_EFFECTIVENESS = f"""
select grouping(category) = 1 as is_total, category, coalesce(sum(quantity), 0)::bigint as units_sold,
    coalesce(sum(quantity) filter (on_sale), 0)::bigint as discounted_units,
    discounted_units / nullif(units_sold, 0) as discount_effectiveness_ratio,
    coalesce(sum(amount), 0)::double as total_revenue,
    coalesce(sum(amount) filter (on_sale), 0)::double as discounted_revenue
from {PURCHASES} left join {CATEGORIES} using (product_id)
group by rollup (category)
"""

DISCOUNT_CONVERSION_LIFT = f"""
with offers as (
    select product_id, count(*) filter (event_type = 'product_view' and on_sale) > 0 as discounted,
        bool_or(event_type = 'add_to_cart')::int as carted, bool_or(event_type = 'purchase')::int as bought
    from live_events where session_id is not null and product_id is not null
    group by session_id, product_id having bool_or(event_type = 'product_view')
)
select category, count(*) filter (discounted) as discounted_offers, count(*) filter (not discounted) as regular_offers,
    avg(carted) filter (discounted) as discounted_cart_rate, avg(carted) filter (not discounted) as regular_cart_rate,
    avg(bought) filter (discounted) as discounted_purchase_rate,
    avg(bought) filter (not discounted) as regular_purchase_rate,
    discounted_purchase_rate / nullif(regular_purchase_rate, 0) as purchase_lift
from offers left join {CATEGORIES} using (product_id) group by 1
"""

DISCOUNT_DEPTH = f"""
with priced as (
    select *, (
        select if(list_price > 0, list_price::decimal(19, 2), null) from list_prices
        where product_id = bought.product_id and valid_from <= {DAY} and (valid_to is null or valid_to >= {DAY})
        order by valid_from desc, price_id desc limit 1
    ) as listed
    from {PURCHASES} bought
), sales as (
    select *, listed - sale_price::decimal(19, 2) as reduction
    from priced left join {CATEGORIES} using (product_id)
    where amount is not null
)
select category, if(reduction < 0, 0, (1000 * reduction)::bigint // (100 * listed)::bigint * 10) as percent_off,
    count(*) as purchases, sum(quantity)::bigint as units_sold, sum(amount)::double as total_revenue,
    sum(reduction * quantity::decimal(12, 0))::double as markdown
from sales group by 1, 2
"""
