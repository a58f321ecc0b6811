"""Tests for forecasting models: exact results on synthetic series and holdout accuracy on the sample data."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.awkward_shop import generate_edge_case_tables
from tests.support import event, rows, run_sql, write_data_folder
from tillwise.forecasting import evaluation, revenue, sql
from tillwise.forecasting.arima import (
    DAILY_SEARCH_SPACE,
    SearchSpace,
    fit_candidates,
    train,
)
from tillwise.forecasting.components import find_anomalies, revenue_anomalies
from tillwise.forecasting.least_squares import fit_orders
from tillwise.forecasting.prediction import forecast
from tillwise.forecasting.products import product_revenue_forecast
from tillwise.forecasting.series import Series
from tillwise.plans.sql.common import DAY, PURCHASES

WEEKLY_SEASONALITY = np.array([0.0, -10, -5, 0, 40, 55, 30])


@pytest.fixture(params=["sf0.01", "sf0.1"])
def shop(request, sample_data) -> str:
    return str(sample_data / request.param)


def _create_series(spark, **values) -> Series:
    points = [
        (name, step, float(value))
        for name, series in values.items()
        for step, value in enumerate(series)
    ]
    return Series.from_totals(
        spark.createDataFrame(points, "series string, step bigint, revenue double")
    )


def _simulate_arma(ar: float, ma: float, length: int) -> np.ndarray:
    shocks = np.random.default_rng(1).normal(size=length)
    values = np.zeros(length)
    for step in range(1, length):
        values[step] = ar * values[step - 1] + shocks[step] + ma * shocks[step - 1]
    return values


def _query_actuals(data_dir: str, series_sql: str) -> pd.DataFrame:
    return run_sql(
        data_dir,
        f"select *, isodow(period) - 1 as weekday from {series_sql} order by n",
    ).to_pandas()


def _collect_and_check_bounds(df, value_col: str = "forecast_value") -> pd.DataFrame:
    pdf = df.toPandas()
    assert np.isfinite(pdf[["lower_bound", value_col, "upper_bound"]]).all(axis=None)
    assert pdf[value_col].between(pdf.lower_bound, pdf.upper_bound).all()
    return pdf


def _rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def _weekday_mean_errors(actuals: pd.DataFrame) -> pd.Series:
    holdout = actuals[-30:]
    return holdout.revenue - holdout.weekday.map(
        actuals[-58:-30].groupby("weekday").revenue.mean()
    )


def test_fit_recovers_known_coefficients():
    (fit,) = fit_orders(
        100 + 0.5 * np.arange(5000) + _simulate_arma(0.7, 0.4, 5000),
        7,
        [1],
        [(1, 0, 1)],
    )
    assert (*fit["ar"], *fit["ma"], fit["slope"], fit["variance"]) == pytest.approx(
        (0.7, 0.4, 0.5, 1), abs=0.05
    )


def test_forecast_extrapolates_noiseless_trend_and_seasonality(spark):
    steps = np.arange(80)
    pattern = 200 + 2 * steps + WEEKLY_SEASONALITY[steps % 7]
    undamped = SearchSpace(7, DAILY_SEARCH_SPACE.seasonalities, damping=1.0)
    result = _collect_and_check_bounds(
        forecast(
            train(
                _create_series(spark, rising=pattern[:50], idle=np.zeros(50)), undamped
            ),
            30,
        )
    )
    forecasts = result.sort_values("step").groupby("series").forecast_value.agg(list)
    assert forecasts["rising"] == pytest.approx(pattern[50:], abs=1e-4)
    assert forecasts["idle"] == [0] * 30


def test_forecast_matches_arima_recursion(spark):
    history = 500 + np.cumsum(_simulate_arma(0.5, 0.3, 300))
    candidates_df = fit_candidates(
        _create_series(spark, walk=history), SearchSpace(7, {"none": []}, damping=1.0)
    )
    model_df = candidates_df.where("p = 1 and d = 1 and q = 2")
    model = model_df.first()
    errors = list(history - model.level - model.slope * np.arange(-299, 1))
    shocks = model.recent_shocks[::-1]
    for _ in range(5):
        delta = (
            model.ar[0] * (errors[-1] - errors[-2])
            + model.ma[0] * shocks[-1]
            + model.ma[1] * shocks[-2]
        )
        errors = [*errors, errors[-1] + delta]
        shocks = [*shocks, 0]
    result = _collect_and_check_bounds(forecast(model_df, 5)).sort_values("step")
    assert list(result.forecast_value) == pytest.approx(
        model.level + model.slope * np.arange(1, 6) + errors[-5:]
    )
    margins = list(
        (result.upper_bound - result.forecast_value) / (1.96 * model.variance**0.5)
    )
    assert margins[:2] == pytest.approx(
        [1, np.hypot(1, 1 + model.ar[0] + model.ma[0])], rel=0.01
    )


def test_backtest_errors_come_only_from_shifts_after_forecast_origin(spark):
    baseline = 100 + WEEKLY_SEASONALITY[np.arange(56) % 7]
    level_shifted = baseline + 28 * (np.arange(56) >= 49)
    metrics_df = evaluation.backtest_model(
        _create_series(spark, jumping=level_shifted, steady=baseline)
    ).drop("mape")
    assert rows(metrics_df) == [
        ("jumping", pytest.approx(7), pytest.approx(14), 0.75),
        ("steady", pytest.approx(0, abs=1e-6), pytest.approx(0, abs=1e-6), 1.0),
    ]


def test_train_rejects_excessive_time_range_from_outlier_timestamp(spark):
    with pytest.raises(ValueError, match="stray timestamp"):
        train(
            Series(_create_series(spark, shop=[1.0] * 30).points, -17_000_000, 29),
            DAILY_SEARCH_SPACE,
        )


def test_flags_all_outliers_in_heavily_contaminated_series(spark):
    rng = np.random.default_rng(3)
    values = 1000 + rng.normal(0, 20, 100)
    outlier_steps = np.arange(18) * 5 + 2
    values[outlier_steps] += np.linspace(800, 4000, 18)
    flagged = {
        step
        for (step,) in rows(
            find_anomalies(_create_series(spark, shop=values))
            .where("is_anomaly")
            .select("step")
        )
    }
    assert set(outlier_steps) <= flagged and len(flagged) <= 20


def test_flags_only_outage_and_spike_in_seasonal_series(spark):
    values = 100 + WEEKLY_SEASONALITY[np.arange(56) % 7]
    values[[10, 40]] = 0, 900
    assert rows(
        find_anomalies(_create_series(spark, shop=values))
        .where("is_anomaly")
        .select("step")
    ) == [(10,), (40,)]


@pytest.mark.parametrize(
    ("job", "step", "minimum", "row_count"),
    [
        (revenue.daily_revenue_forecast, timedelta(days=1), 14, 30),
        (revenue.hourly_revenue_forecast, timedelta(hours=1), 336, 168),
        (revenue.forecast_daily_retrain, timedelta(days=1), 16, 90),
        (evaluation.forecast_vs_actual, timedelta(days=1), 58, 30),
        (evaluation.hourly_forecast_vs_actual, timedelta(hours=1), 840, 168),
        (evaluation.forecast_model_backtest, timedelta(days=1), 56, 1),
        (revenue.category_revenue_forecast, timedelta(days=1), 58, 60),
        (revenue_anomalies, timedelta(days=1), 28, 28),
    ],
)
def test_job_returns_rows_only_from_minimum_series_length(
    spark, tmp_path, job, step, minimum, row_count
):
    for length, expected in ((minimum - 1, 0), (minimum, row_count)):
        endpoints = [
            pd.Timestamp("2025-03-01") + step * index for index in (0, length - 1)
        ]
        data_dir = write_data_folder(
            tmp_path / str(length),
            live_events=[event("purchase", str(ts)) for ts in endpoints],
        )
        assert job(spark, data_dir).count() == expected


def test_retraining_ignores_future_data_and_is_idempotent(spark, warehouse):
    values = 100 + 10 * _simulate_arma(0.3, 0, 40)
    training_end = date(1970, 1, 1) + timedelta(days=29)
    revenue.retrain_daily_model(
        _create_series(spark, shop=values[:30]), warehouse, training_end
    )
    first_run = rows(warehouse.table(revenue.ISSUED_FORECASTS).read())
    revenue.retrain_daily_model(
        _create_series(spark, shop=[*values[:30], *values[30:] * 50]),
        warehouse,
        training_end,
    )
    assert (
        len(first_run) == 30
        and rows(warehouse.table(revenue.ISSUED_FORECASTS).read()) == first_run
    )
    assert warehouse.table(revenue.DAILY_MODEL).read().count() == 1


@pytest.mark.usefixtures("as_on_a_cluster")
def test_edge_case_data_produces_finite_forecasts(spark, tmp_path):
    data_dir = write_data_folder(tmp_path, **generate_edge_case_tables(seed=6))
    assert (
        _collect_and_check_bounds(revenue.category_revenue_forecast(spark, data_dir))
        .category.isna()
        .sum()
        == 60
    )
    assert (
        len(_collect_and_check_bounds(revenue.hourly_revenue_forecast(spark, data_dir)))
        == 168
    )
    assert (
        product_revenue_forecast(spark, data_dir)
        .toPandas()
        .next_forecast.between(0, 1e9)
        .all()
    )


def test_order_search_selects_lowest_aicc_per_category(spark, sample_data):
    candidates = revenue.forecast_order_search(
        spark, str(sample_data / "sf0.01")
    ).toPandas()
    for _, fits in candidates.groupby("category", dropna=False):
        assert (
            len(fits) == 72
            and not fits.duplicated(["seasonality", "p", "d", "q"]).any()
        )
        assert list(fits[fits.is_chosen].aicc) == [fits.aicc.min()]
    assert (
        candidates.aicc.notna() == (candidates.status == "usable")
    ).all() and "unstable" in set(candidates.status)
    assert (candidates[["ar_1", "ar_2"]].count(axis=1) == candidates.p).all()


def test_daily_forecast_preserves_level_and_weekend_lift(spark, shop):
    def compute_weekend_lift(values: pd.Series, weekdays: pd.Series) -> float:
        return values[weekdays >= 4].mean() / values[weekdays < 4].mean()

    actuals = _query_actuals(shop, sql.SHOP_DAILY_SERIES)
    result = _collect_and_check_bounds(revenue.daily_revenue_forecast(spark, shop))
    assert list(result.forecast_date) == [
        actuals.period.max().date() + timedelta(days=h) for h in result.horizon
    ]
    assert 0.7 <= result.forecast_value.mean() / actuals.revenue[-28:].mean() <= 1.4
    forecast_lift = compute_weekend_lift(
        result.forecast_value, result.forecast_date.map(date.weekday)
    )
    assert forecast_lift == pytest.approx(
        compute_weekend_lift(actuals.revenue, actuals.weekday), rel=0.3
    )
    assert result.equals(revenue.daily_revenue_forecast(spark, shop).toPandas())


def test_components_sum_to_forecast(spark, sample_data):
    result = revenue.daily_forecast_components(
        spark, str(sample_data / "sf0.01")
    ).toPandas()
    assert list(result.trend + result.seasonal + result.short_term) == pytest.approx(
        list(result.forecast_value)
    )
    assert list(result.seasonal[7:]) == pytest.approx(list(result.seasonal[:-7]))
    assert result.seasonal[:7].sum() == pytest.approx(0, abs=1e-6)


def test_hourly_forecast_preserves_level_and_intraday_profile(spark, shop):
    actuals = _query_actuals(shop, sql.SHOP_HOURLY_SERIES)
    result = _collect_and_check_bounds(revenue.hourly_revenue_forecast(spark, shop))
    assert 0.7 <= result.forecast_value.mean() / actuals.revenue[-672:].mean() <= 1.4
    forecast_profile = result.forecast_value.groupby(
        result.forecast_hour.dt.hour
    ).mean()
    assert (
        forecast_profile.corr(actuals.revenue.groupby(actuals.period.dt.hour).mean())
        >= 0.7
    )


def test_daily_forecast_holdout_accuracy_and_coverage(spark, shop):
    actuals = _query_actuals(shop, sql.SHOP_DAILY_SERIES)
    result = _collect_and_check_bounds(evaluation.forecast_vs_actual(spark, shop))
    assert list(result.sort_values("sale_date").actual_revenue) == pytest.approx(
        list(actuals.revenue[-30:])
    )
    assert (
        result.absolute_error.mean() <= 1.4 * _weekday_mean_errors(actuals).abs().mean()
    )
    assert result.within_bounds.sum() >= 22
    assert (result.upper_bound - result.lower_bound).mean() <= 6 * actuals.revenue[
        :-30
    ].std(ddof=0)


def test_hourly_forecast_beats_seasonal_naive_baseline_on_holdout(spark, shop):
    actuals = _query_actuals(shop, sql.SHOP_HOURLY_SERIES).revenue.to_numpy()
    result = _collect_and_check_bounds(
        evaluation.hourly_forecast_vs_actual(spark, shop)
    ).sort_values("sale_hour")
    assert list(result.actual_revenue) == pytest.approx(actuals[-168:])
    assert _rmse(result.absolute_error) < _rmse(actuals[-168:] - actuals[-336:-168])
    assert result.within_bounds.mean() >= 0.85


def test_category_forecast_holdout_accuracy(spark, shop):
    holdout = _collect_and_check_bounds(
        revenue.category_revenue_forecast(spark, shop)
    ).query("kind == 'holdout'")
    actuals_by_category = _query_actuals(shop, sql.CATEGORY_DAILY_SERIES).groupby(
        "category", dropna=False
    )
    naive_errors = pd.concat(
        _weekday_mean_errors(actuals) for _, actuals in actuals_by_category
    )
    assert len(holdout) == len(naive_errors)
    assert _rmse(holdout.forecast_value - holdout.actual_revenue) <= 1.1 * _rmse(
        naive_errors
    )
    assert 0.6 <= holdout.forecast_value.sum() / holdout.actual_revenue.sum() <= 1.6


def test_per_product_models_require_minimum_selling_days(spark, tmp_path):
    days = [date(2025, 6, 1) + timedelta(days=offset) for offset in range(58)]
    sales = [
        ("A", 10.0, days[:28]),
        ("B", 25.0, days[:28]),
        ("rare", 5.0, days[:27]),
        (None, 5.0, days[:28]),
    ]
    events = [
        event("purchase", str(day), product_id=product_id, sale_price=price)
        for product_id, price, selling_days in sales
        for day in selling_days
    ]
    forecast_df = revenue.steady_seller_forecast(
        spark, write_data_folder(tmp_path, live_events=events)
    )
    expected = [
        (product_id, day, pytest.approx(price))
        for product_id, price, _ in sales[:2]
        for day in days[28:]
    ]
    assert (
        rows(forecast_df.select("product_id", "forecast_date", "forecast_value"))
        == expected
    )


def test_view_only_product_is_allocated_forecast_share(spark, tmp_path):
    purchases = [event("purchase", "2025-06-01")]
    views = [event("product_view", "2025-06-01", product_id="B", sale_price=None)]
    forecast_without_views, forecast_with_views = (
        product_revenue_forecast(
            spark, write_data_folder(tmp_path / name, live_events=events)
        )
        .first()
        .next_forecast
        for name, events in (("alone", purchases), ("shared", purchases + views))
    )
    assert (forecast_without_views, forecast_with_views) == (
        300,
        pytest.approx(150, rel=0.05),
    )


def test_product_forecast_holdout_accuracy(spark, shop):
    actuals_sql = f"""
        select product_id, max(age) >= 30 as sold_before, coalesce(sum(amount) filter (age < 30), 0)::double as actual,
            coalesce(sum(amount) filter (age between 30 and 59), 0)::double as previous
        from (select *, max({DAY}) over () - {DAY} as age from {PURCHASES}) where product_id is not null group by 1
    """
    result = (
        run_sql(shop, actuals_sql)
        .to_pandas()
        .merge(product_revenue_forecast(spark, shop).toPandas(), "outer")
    )
    assert (
        np.allclose(result.holdout_actual, result.actual)
        and (result.next_forecast >= 0).all()
    )
    assert (result.holdout_forecast.notna() == result.sold_before).all()
    evaluated = result[result.sold_before]
    assert _rmse(evaluated.holdout_forecast - evaluated.actual) < _rmse(
        evaluated.previous - evaluated.actual
    )
    assert 0.6 <= evaluated.holdout_forecast.sum() / evaluated.actual.sum() <= 1.6


def test_flags_extreme_outliers_with_bounded_anomaly_rate(spark, shop):
    result = _collect_and_check_bounds(
        revenue_anomalies(spark, shop), "expected_revenue"
    )
    weekday_median = result.total_revenue.groupby(
        result.sale_date.map(date.weekday)
    ).transform("median")
    deviation = (result.total_revenue - weekday_median).abs()
    assert result.is_anomaly[
        (deviation > 8 * deviation.median()) & (deviation > 0.75 * weekday_median)
    ].all()
    assert 0 < result.is_anomaly.mean() <= 0.2
