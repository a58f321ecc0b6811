"""Out-of-sample evaluation of the daily and hourly revenue models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillwise.forecasting.arima import (
    DAILY_SEARCH_SPACE,
    HOURLY_SEARCH_SPACE,
    SearchSpace,
    train,
)
from tillwise.forecasting.baselines import error_metrics
from tillwise.forecasting.prediction import forecast
from tillwise.forecasting.series import (
    HORIZON_DAYS,
    DAYS_PER_WEEK,
    HOURS_PER_WEEK,
    Series,
    category_series,
    daily_series,
    hourly_series,
    step_to_date,
    step_to_hour,
)
from tillwise.operators.joins import lookup_join
from tillwise.plans.revenue import revenue_by_day, revenue_by_hour
from tillwise.sources.inputs import read_events, read_products

# Minimum training history for an evaluation to be meaningful.
MIN_TRAINING_WEEKS = 4


def with_actuals(forecasts: DataFrame, series: Series) -> DataFrame:
    """Add ``actual_revenue``, ``absolute_error`` and ``within_bounds``, which are null for future steps."""
    actuals = series.points.selectExpr("series", "step", "revenue as actual_revenue")
    return lookup_join(forecasts, actuals, ["series", "step"], "left").selectExpr(
        "*",
        "abs(actual_revenue - forecast_value) as absolute_error",
        "actual_revenue between lower_bound and upper_bound as within_bounds",
    )


def forecast_holdout(
    series: Series, search_space: SearchSpace, holdout_steps: int
) -> DataFrame:
    """Train on all but the last ``holdout_steps`` steps, then compare the holdout forecast with the actuals."""
    series = series.if_at_least(
        holdout_steps + MIN_TRAINING_WEEKS * search_space.period
    )
    holdout = with_actuals(
        forecast(
            train(series, search_space, [series.last - holdout_steps]), holdout_steps
        ),
        series,
    )
    value_columns = ["actual_revenue", "forecast_value", "lower_bound", "upper_bound"]
    return holdout.select(
        "series", "step", *value_columns, "absolute_error", "within_bounds"
    )


def forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the daily model with the last 30 days as the holdout set."""
    holdout = forecast_holdout(
        daily_series(revenue_by_day(read_events(spark, data_dir))),
        DAILY_SEARCH_SPACE,
        HORIZON_DAYS,
    )
    return holdout.select(step_to_date().alias("sale_date"), "*").drop("series", "step")


def hourly_forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the hourly model with the last week as the holdout set."""
    holdout = forecast_holdout(
        hourly_series(revenue_by_hour(read_events(spark, data_dir))),
        HOURLY_SEARCH_SPACE,
        HOURS_PER_WEEK,
    )
    return holdout.select(step_to_hour().alias("sale_hour"), "*").drop("series", "step")


def backtest_model(series: Series, num_origins: int = 4) -> DataFrame:
    """Return week-ahead error metrics and interval coverage from a rolling-origin backtest of the daily model.

    The model is retrained at each of the last ``num_origins`` weekly origins.
    """
    series = series.if_at_least((num_origins + MIN_TRAINING_WEEKS) * DAYS_PER_WEEK)
    models = train(
        series,
        DAILY_SEARCH_SPACE,
        [series.last - weeks * DAYS_PER_WEEK for weeks in range(1, num_origins + 1)],
    )
    coverage = expr("avg(int(within_bounds)) as interval_coverage")
    return (
        with_actuals(forecast(models, DAYS_PER_WEEK), series)
        .groupBy("series")
        .agg(*error_metrics(), coverage)
    )


def forecast_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the daily model per category over the last four weeks, retraining for each week.

    The error metrics are directly comparable with those of :func:`tillwise.forecasting.baselines.forecast_backtest`.
    """
    series = category_series(
        read_events(spark, data_dir), read_products(spark, data_dir)
    )
    return backtest_model(series).withColumnRenamed("series", "category")
