"""SQL for :mod:`tillwise.plans.refresh`."""

from tillwise.plans.sql.health import PRODUCT_HEALTH_SCORE
from tillwise.plans.sql.incremental import (
    DAILY_RUN_CTES,
    FIRST_VISIBLE_RUN,
    HOURLY_RUN_CTES,
)
from tillwise.plans.sql.kpis import PRODUCT_KPIS
from tillwise.plans.sql.revenue import DAILY_REVENUE, HOURLY_REVENUE
from tillwise.plans.sql.trending import TRENDING_SCORE


def _build_control_totals_sql(daily_sql: str, hourly_sql: str) -> str:
    models = {
        "daily_revenue": (daily_sql, "total_revenue"),
        "hourly_revenue": (hourly_sql, "total_revenue"),
        "product_kpis": (PRODUCT_KPIS, "total_revenue"),
        "product_health_score": (PRODUCT_HEALTH_SCORE, "health_score"),
        "trending_score": (TRENDING_SCORE, "trending_score"),
    }
    return " union all ".join(
        f"select '{name}' as model, count(*) as row_count, coalesce(sum({metric_col}), 0) as total from ({query})"
        for name, (query, metric_col) in models.items()
    )


def _build_run_totals_sql(run_number: int) -> str:
    snapshot_sql = f"select revenue::double as total_revenue from after_{run_number}"
    return f"""select {run_number} as run_number, * from (
        with live_events as (select * from all_events where {FIRST_VISIBLE_RUN} <= {run_number})
        {_build_control_totals_sql(f"{DAILY_RUN_CTES} {snapshot_sql}", f"{HOURLY_RUN_CTES} {snapshot_sql}")}
    )"""


MODELS_FULL_REFRESH = _build_control_totals_sql(DAILY_REVENUE, HOURLY_REVENUE)

MODELS_SCHEDULED_RUN = f"""
with all_events as (select * from live_events)
{_build_run_totals_sql(1)} union all {_build_run_totals_sql(2)} union all {_build_run_totals_sql(3)}
"""

REPORTS_PUBLISH = f"""
with all_events as (select * from live_events)
select 1 as publication, model as report, row_count, total
from (with live_events as (select * from all_events where {FIRST_VISIBLE_RUN} = 1) {MODELS_FULL_REFRESH})
union all
select 2, * from ({MODELS_FULL_REFRESH})
"""
