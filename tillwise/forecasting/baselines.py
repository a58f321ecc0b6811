"""Closed-form baseline forecasts for benchmarking the trained models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    lag,
    last,
    lit,
    pmod,
    regr_slope,
    sqrt,
    try_element_at,
    when,
)

from tillwise.forecasting.series import (
    HOURS_PER_DAY,
    HORIZON_DAYS,
    DAYS_PER_WEEK,
    HOURS_PER_WEEK,
    Series,
    category_series,
    hourly_series,
    step_to_date,
    step_to_hour,
)
from tillwise.plans.revenue import revenue_by_hour
from tillwise.sources.inputs import read_events, read_products

_ONE_CENT = 0.01


def forecast_seasonal_trend(series: Series, period: int, horizon: int) -> DataFrame:
    """Forecast each series as its least-squares linear trend multiplied by a seasonal index.

    A season's index is its mean revenue-to-trend ratio where the trend exceeds one cent, or 1 if it never does.
    """
    series_window = Window.partitionBy("series")
    trend_params = {
        "slope": coalesce(regr_slope("revenue", "step").over(series_window), lit(0.0)),
        "mean": avg("revenue").over(series_window),
    }
    trend = col("mean") + col("slope") * (
        col("step") - (series.first + series.last) / 2
    )
    season = pmod("step", lit(period))
    return (
        series.points.withColumns(trend_params)
        .groupBy("series", *trend_params, season.alias("season"))
        .agg(avg(when(trend > _ONE_CENT, col("revenue") / trend)).alias("index"))
        .groupBy("series", *trend_params)
        .agg(expr("map_from_entries(collect_list(struct(season, index))) as indices"))
        .withColumn(
            "step",
            expr(f"explode(sequence({series.last + 1}L, {series.last + horizon}L))"),
        )
        .withColumns(
            {
                "trend_value": trend,
                "index": coalesce(try_element_at("indices", season), lit(1.0)),
            }
        )
        .selectExpr(
            "series",
            "step",
            "trend_value",
            "index",
            "trend_value * index as forecast_value",
        )
    )


def forecast_baseline_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 30 days of revenue per category using a linear trend and a day-of-week index."""
    series = category_series(
        read_events(spark, data_dir), read_products(spark, data_dir)
    )
    return forecast_seasonal_trend(
        series, period=DAYS_PER_WEEK, horizon=HORIZON_DAYS
    ).select(
        expr("series as category"),
        step_to_date().alias("forecast_date"),
        "trend_value",
        expr("index as weekday_index"),
        "forecast_value",
    )


def forecast_baseline_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast one week of total hourly revenue using a linear trend and an hour-of-day index."""
    series = hourly_series(revenue_by_hour(read_events(spark, data_dir)))
    return forecast_seasonal_trend(
        series, period=HOURS_PER_DAY, horizon=HOURS_PER_WEEK
    ).select(
        step_to_hour().alias("forecast_hour"),
        "trend_value",
        expr("index as hour_index"),
        "forecast_value",
    )


def error_metrics() -> list[Column]:
    """Return MAE, RMSE and MAPE aggregates comparing ``forecast_value`` with ``actual_revenue``.

    MAPE excludes days with less than one cent of revenue.
    """
    abs_error = expr("abs(forecast_value - actual_revenue)")
    actual = col("actual_revenue")
    return [
        avg(abs_error).alias("mae"),
        sqrt(avg(abs_error * abs_error)).alias("rmse"),
        avg(when(actual >= _ONE_CENT, abs_error / actual)).alias("mape"),
    ]


def backtest_naive_methods(series: Series, num_origins: int = 4) -> DataFrame:
    """Return error metrics for three naive daily methods from a rolling-origin, week-ahead backtest."""
    lookback_weeks = 4
    history_window = Window.partitionBy("series").orderBy("step")
    weekly_lags = [
        lag("revenue", weeks * DAYS_PER_WEEK).over(history_window)
        for weeks in range(1, lookback_weeks + 1)
    ]
    is_origin = (series.last - col("step")) % DAYS_PER_WEEK == 0
    forecasts_by_method = {
        "last_week": weekly_lags[0],
        "weekday_mean": sum(weekly_lags) / lookback_weeks,
        "overall_mean": last("origin_mean", ignorenulls=True).over(
            history_window.rowsBetween(-DAYS_PER_WEEK, -1)
        ),
    }
    return (
        series.if_at_least((num_origins + lookback_weeks) * DAYS_PER_WEEK)
        .points.withColumn(
            "origin_mean", when(is_origin, avg("revenue").over(history_window))
        )
        .withColumns(forecasts_by_method)
        .where(col("step") > series.last - num_origins * DAYS_PER_WEEK)
        .withColumnRenamed("revenue", "actual_revenue")
        .unpivot(
            ["series", "actual_revenue"],
            list(forecasts_by_method),
            "method",
            "forecast_value",
        )
        .groupBy("series", "method")
        .agg(*error_metrics())
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest three naive methods per category over the last four weeks as a benchmark for trained models."""
    series = category_series(
        read_events(spark, data_dir), read_products(spark, data_dir)
    )
    return backtest_naive_methods(series).withColumnRenamed("series", "category")
