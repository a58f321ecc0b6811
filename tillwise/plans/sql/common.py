"""SQL fragments shared by multiple queries."""

DAY = "cast(event_timestamp as date)"
HOUR = "date_trunc('hour', event_timestamp)"
WEEK = "cast(date_trunc('week', event_timestamp) as date)"
MONTH = "cast(date_trunc('month', event_timestamp) as date)"

AMOUNT = "cast(sale_price as decimal(19, 2)) * quantity"

PURCHASES = (
    f"(select *, {AMOUNT} as amount from live_events where event_type = 'purchase')"
)

CATEGORIES = (
    "(select product_id, min(category) as category from products group by product_id)"
)
