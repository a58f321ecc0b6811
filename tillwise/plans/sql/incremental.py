"""SQL for :mod:`tillwise.plans.incremental`, under the default schedule of three runs."""

from tillwise.plans.sql.common import DAY, HOUR, PURCHASES

FIRST_VISIBLE_RUN = """
    case when received_at < timestamptz '2025-06-18 18:30:00+00' then 1
        when received_at < timestamptz '2025-06-18 19:30:00+00' then 2 else 3 end
"""


def _build_incremental_run_ctes(period: str, incremental_filter: str) -> str:
    """Build CTEs ``after_1`` to ``after_3``, where runs 2 and 3 upsert totals of rows matching ``incremental_filter``."""
    select_totals = (
        f"select {period} as period, sum(amount) as revenue, count(*) as purchases"
    )
    ctes = [
        f"after_1 as ({select_totals}, 1 as last_run from {PURCHASES} where {FIRST_VISIBLE_RUN} = 1 group by 1)"
    ]
    for run in (2, 3):
        ctes.append(f"""after_{run} as (
            select * from (
                select * from after_{run - 1}
                union all
                {select_totals}, {run} from {PURCHASES}, (select max(period) as mark from after_{run - 1})
                where {FIRST_VISIBLE_RUN} <= {run} and ({incremental_filter}) group by 1
            ) qualify last_run = max(last_run) over (partition by period)
        )""")
    return "with " + ", ".join(ctes)


DAILY_RUN_CTES = _build_incremental_run_ctes(DAY, f"{DAY} > mark")
HOURLY_RUN_CTES = _build_incremental_run_ctes(HOUR, "event_timestamp > mark")

DAILY_REVENUE_INCREMENTAL = f"{DAILY_RUN_CTES} select period as sale_date, revenue::double as total_revenue from after_3"

HOURLY_REVENUE_INCREMENTAL = f"{HOURLY_RUN_CTES} select period as sale_hour, revenue::double as total_revenue from after_3"

DAILY_REVENUE_LOOKBACK = f"""
{_build_incremental_run_ctes(DAY, f"mark is null or {DAY} >= mark - 3")}
select period as sale_date, revenue::double as total_revenue, last_run from after_3
"""

HOURLY_REVENUE_LOOKBACK = f"""
{_build_incremental_run_ctes(HOUR, f"mark is null or {DAY} >= mark::date - 3")}
select period as sale_hour, revenue::double as total_revenue from after_3
"""

INCREMENTAL_DRIFT_AUDIT = f"""
{DAILY_RUN_CTES}
select period as sale_date, if(kept.purchases is null, 'missing', 'stale') as status,
    truth.purchases - coalesce(kept.purchases, 0) as missed_purchases,
    kept.revenue::double as stored_revenue, truth.revenue::double as full_revenue
from (select {DAY} as period, sum(amount) as revenue, count(*) as purchases from {PURCHASES} group by 1) truth
left join after_3 kept using (period)
where missed_purchases > 0
"""
