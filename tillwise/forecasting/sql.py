"""DuckDB reference queries for the closed-form forecasting jobs, used in tests to validate the Spark results."""

from tillwise.plans.sql.common import CATEGORIES, DAY, PURCHASES


def _build_series_sql(time_unit: str, category: str = "category") -> str:
    """Build a subquery for gap-filled revenue series.

    Its columns are ``category``, ``period``, ``n`` (zero-based), ``last_n``, ``revenue`` and ``is_filled``.
    """
    return f"""(
        with sales as (
            select {category} as category, date_trunc('{time_unit}', event_timestamp) as period, sum(amount) as revenue
            from {PURCHASES} left join {CATEGORIES} using (product_id) group by 1, 2
        ), calendar as (
            select period, row_number() over (order by period) - 1 as n, count(*) over () - 1 as last_n
            from (select unnest(generate_series(min(period), max(period), interval 1 {time_unit})) as period from sales)
        ), grid as (
            select * from (select distinct category from sales), calendar
        )
        select grid.*, coalesce(revenue, 0)::double as revenue, sales.period is null as is_filled
        from grid left join sales on sales.category is not distinct from grid.category and sales.period = grid.period
    )"""


CATEGORY_DAILY_SERIES = _build_series_sql("day")
SHOP_DAILY_SERIES = _build_series_sql("day", category="null")
SHOP_HOURLY_SERIES = _build_series_sql("hour", category="null")


def _build_seasonal_trend_sql(
    series_sql: str, time_unit: str, season_fn: str, horizon: int
) -> str:
    return f"""(
        with lines as (
            select category, max(period) as last_period, max(n) as end_n,
                if(count(*) = 1, 0, regr_slope(revenue, n)) as slope, avg(revenue) - slope * avg(n) as intercept
            from {series_sql} group by 1
        ), indices as (
            select s.category, {season_fn}(period) as season, avg(revenue / (intercept + slope * n)) as factor
            from {series_sql} s join lines on s.category is not distinct from lines.category
            where intercept + slope * n > 0.01 group by 1, 2
        ), future as (
            select category, last_period + h * interval 1 {time_unit} as period,
                intercept + slope * (end_n + h) as trend_value
            from lines, generate_series(1, {horizon}) steps(h)
        )
        select future.*, coalesce(factor, 1) as factor
        from future left join indices
            on indices.category is not distinct from future.category and season = {season_fn}(period)
    )"""


FORECAST_FRAME_DAILY = f"""
with sales as (
    select product_id, {DAY} as sale_date, sum(amount) as revenue, sum(quantity) as units, count(*) as purchases
    from {PURCHASES} group by 1, 2
), grid as (
    select product_id,
        unnest(generate_series(min(sale_date), (select max(sale_date) from sales), interval 1 day))::date as sale_date
    from sales where product_id is not null group by 1
)
select product_id, sale_date, coalesce(revenue, 0)::double as total_revenue, coalesce(units, 0)::bigint as units_sold,
    purchases is null as is_filled
from grid left join sales using (product_id, sale_date)
"""

FORECAST_FRAME_HOURLY = f"""
select category, period as sale_hour, revenue as total_revenue, is_filled from {_build_series_sql("hour")}
"""

FORECAST_BASELINE_DAILY = f"""
select category, period::date as forecast_date, trend_value, factor as weekday_index,
    trend_value * factor as forecast_value
from {_build_seasonal_trend_sql(CATEGORY_DAILY_SERIES, "day", "isodow", 30)}
"""

FORECAST_BASELINE_HOURLY = f"""
select period as forecast_hour, trend_value, factor as hour_index, trend_value * factor as forecast_value
from {_build_seasonal_trend_sql(SHOP_HOURLY_SERIES, "hour", "hour", 168)}
"""

FORECAST_BACKTEST = f"""
with series as {CATEGORY_DAILY_SERIES}, forecasts as (
    select target.category, target.revenue as actual,
        avg(past.revenue) filter (target.n - past.n = 7) as last_week,
        avg(past.revenue) filter (target.n - past.n in (7, 14, 21, 28)) as weekday_mean,
        avg(past.revenue) as overall_mean
    from (values (28), (21), (14), (7)) origins(back)
    join series target on target.n - (target.last_n - back) between 1 and 7
    join series past on past.category is not distinct from target.category and past.n <= past.last_n - back
    where target.last_n >= 55
    group by target.category, target.n, target.revenue
)
select category, method, avg(abs(forecast - actual)) as mae, sqrt(avg(pow(forecast - actual, 2))) as rmse,
    avg(abs((forecast - actual) / actual)) filter (actual >= 0.01) as mape
from forecasts unpivot (forecast for method in (last_week, weekday_mean, overall_mean))
group by 1, 2
"""

REVENUE_DECOMPOSITION = f"""
with trended as (
    select category, period::date as sale_date, revenue,
        case when n between 3 and last_n - 3
            then avg(revenue) over (partition by category order by n rows between 3 preceding and 3 following)
        end as trend
    from {CATEGORY_DAILY_SERIES} where last_n >= 12
), effects as (
    select category as of_category, isodow(sale_date) as weekday,
        avg(revenue - trend) - avg(avg(revenue - trend)) over (partition by category) as seasonal
    from trended group by 1, 2
)
select category, sale_date, revenue as total_revenue, trend, seasonal, revenue - trend - seasonal as remainder
from trended join effects on of_category is not distinct from category and weekday = isodow(sale_date)
"""
