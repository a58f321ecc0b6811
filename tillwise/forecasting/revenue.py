"""Training, persistence and forecasting for the revenue models of the shop, categories and frequently sold products."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, get, when

from tillwise.forecasting.arima import (
    DAILY_SEARCH_SPACE,
    HOURLY_SEARCH_SPACE,
    fit_candidates,
    train,
)
from tillwise.forecasting.evaluation import MIN_TRAINING_WEEKS, with_actuals
from tillwise.forecasting.prediction import forecast
from tillwise.forecasting.series import (
    HORIZON_DAYS,
    DAYS_PER_WEEK,
    HOURS_PER_WEEK,
    Series,
    category_series,
    daily_series,
    hourly_series,
    product_series,
    step_to_date,
    step_to_hour,
)
from tillwise.plans.revenue import (
    daily_revenue,
    daily_revenue_table,
    hourly_revenue,
    hourly_revenue_table,
)
from tillwise.sources.inputs import read_events, read_products
from tillwise.sources.scratch import materialize
from tillwise.sources.warehouse import Table, Warehouse, overwrite_and_read

DAILY_MODEL = "sales_model_daily"
HOURLY_MODEL = "sales_model_hourly"
CATEGORY_MODELS = "sales_models_by_category"
PRODUCT_MODELS = "sales_models_by_product"
ISSUED_FORECASTS = "issued_daily_forecasts"

_FORECAST_COLUMNS = ["forecast_value", "lower_bound", "upper_bound"]
_COMPONENT_COLUMNS = ["trend", "seasonal", "short_term"]
_EPOCH_DATE = date(1970, 1, 1)


def read_daily_series(warehouse: Warehouse) -> Series:
    """Read the shop-level series from the stored daily revenue table."""
    return daily_series(daily_revenue_table(warehouse).read())


def train_daily_model(warehouse: Warehouse) -> None:
    """Train on the daily revenue table and overwrite the stored daily model."""
    warehouse.table(DAILY_MODEL).replace(
        train(read_daily_series(warehouse), DAILY_SEARCH_SPACE)
    )


def train_hourly_model(warehouse: Warehouse) -> None:
    """Train on the hourly revenue table and overwrite the stored hourly model."""
    warehouse.table(HOURLY_MODEL).replace(
        train(
            hourly_series(hourly_revenue_table(warehouse).read()), HOURLY_SEARCH_SPACE
        )
    )


def forecast_days(
    warehouse: Warehouse, horizon: int = HORIZON_DAYS, level: float = 0.95
) -> DataFrame:
    """Return the stored daily model's forecast with prediction intervals and components."""
    forecasts = forecast(warehouse.table(DAILY_MODEL).read(), horizon, level)
    return forecasts.select(
        step_to_date().alias("forecast_date"),
        "horizon",
        *_FORECAST_COLUMNS,
        *_COMPONENT_COLUMNS,
    )


def forecast_hours(
    warehouse: Warehouse, horizon: int = HOURS_PER_WEEK, level: float = 0.95
) -> DataFrame:
    """Return the stored hourly model's forecast with prediction intervals and components."""
    forecasts = forecast(warehouse.table(HOURLY_MODEL).read(), horizon, level)
    return forecasts.select(
        step_to_hour().alias("forecast_hour"),
        "horizon",
        *_FORECAST_COLUMNS,
        *_COMPONENT_COLUMNS,
    )


def _ensure_daily_revenue(data_dir: str, warehouse: Warehouse) -> None:
    if not daily_revenue_table(warehouse).exists():
        daily_revenue(warehouse.spark, data_dir, warehouse.path)


def _train_and_forecast_daily(data_dir: str, warehouse: Warehouse) -> DataFrame:
    _ensure_daily_revenue(data_dir, warehouse)
    train_daily_model(warehouse)
    return forecast_days(warehouse)


def daily_revenue_forecast(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Forecast the shop's daily revenue for the next 30 days, with 95% prediction intervals.

    Stores a model trained on the daily revenue table, which is built only if it is missing. Returns no rows if there
    is less than two weeks of sales history.
    """
    return _train_and_forecast_daily(data_dir, Warehouse(spark, warehouse_dir)).drop(
        *_COMPONENT_COLUMNS
    )


def daily_forecast_components(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Decompose the 30-day forecast into trend, weekly seasonal and short-term (ARIMA) components."""
    forecasts = _train_and_forecast_daily(data_dir, Warehouse(spark, warehouse_dir))
    return forecasts.select("forecast_date", "forecast_value", *_COMPONENT_COLUMNS)


def hourly_revenue_forecast(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Forecast the shop's hourly revenue for the next week, with 95% prediction intervals.

    Stores a model trained on the hourly revenue table, which is built only if it is missing. Returns no rows if there
    is less than two weeks of sales history.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if not hourly_revenue_table(warehouse).exists():
        hourly_revenue(spark, data_dir, warehouse.path)
    train_hourly_model(warehouse)
    return forecast_hours(warehouse).drop(*_COMPONENT_COLUMNS)


def _issued_forecasts_table(warehouse: Warehouse) -> Table:
    return warehouse.table(ISSUED_FORECASTS, partition_by=col("trained_through"))


def retrain_daily_model(
    series: Series, warehouse: Warehouse, cutoff_date: date
) -> None:
    """Run the daily retraining job on data through ``cutoff_date``.

    Overwrites the stored model and the matching ``trained_through`` partition of the issued forecasts table.
    """
    origin = min((cutoff_date - _EPOCH_DATE).days, series.last)
    model = overwrite_and_read(
        warehouse.table(DAILY_MODEL), train(series, DAILY_SEARCH_SPACE, [origin])
    )
    forecasts = forecast(model, HORIZON_DAYS).select(
        step_to_date("trained_through").alias("trained_through"),
        step_to_date().alias("forecast_date"),
        *_FORECAST_COLUMNS,
    )
    _issued_forecasts_table(warehouse).replace_partitions(forecasts)


def forecast_daily_retrain(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None, days: int = 3
) -> DataFrame:
    """Retrain the daily model for each of the last ``days`` days and return all issued forecasts.

    The history shows how the forecast changed from day to day. ``is_current`` flags the stored model's forecast.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    _ensure_daily_revenue(data_dir, warehouse)
    series = read_daily_series(warehouse).if_at_least(2 * DAYS_PER_WEEK + days - 1)
    last_day = _EPOCH_DATE + timedelta(days=series.last)
    for days_ago in reversed(range(days)):
        retrain_daily_model(series, warehouse, last_day - timedelta(days=days_ago))
    return (
        _issued_forecasts_table(warehouse)
        .read()
        .withColumn("is_current", col("trained_through") == last_day)
    )


def category_revenue_forecast(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Train and store one model per category, and forecast daily revenue for the next 30 days.

    The ``future`` rows are the forecast. The ``holdout`` rows evaluate a model trained without the last 30 days.
    """
    series = category_series(
        read_events(spark, data_dir), read_products(spark, data_dir)
    )
    series = series.if_at_least(HORIZON_DAYS + MIN_TRAINING_WEEKS * DAYS_PER_WEEK)
    models = materialize(
        train(series, DAILY_SEARCH_SPACE, [series.last - HORIZON_DAYS, series.last])
    )
    is_latest_origin = col("trained_through") == series.last
    Warehouse(spark, warehouse_dir).table(CATEGORY_MODELS).replace(
        models.where(is_latest_origin)
    )
    return with_actuals(forecast(models, HORIZON_DAYS), series).select(
        expr("series as category"),
        step_to_date().alias("forecast_date"),
        when(is_latest_origin, "future").otherwise("holdout").alias("kind"),
        "actual_revenue",
        *_FORECAST_COLUMNS,
    )


def steady_seller_forecast(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    min_selling_days: int = 28,
) -> DataFrame:
    """Forecast daily revenue for the next 30 days for each product sold on at least ``min_selling_days`` days.

    Stores one model per product. :mod:`tillwise.forecasting.products` forecasts a monthly total for all sold products.
    """
    series = product_series(read_events(spark, data_dir), min_selling_days)
    models = overwrite_and_read(
        Warehouse(spark, warehouse_dir).table(PRODUCT_MODELS),
        train(series, DAILY_SEARCH_SPACE),
    )
    forecasts = forecast(models, HORIZON_DAYS)
    return forecasts.select(
        expr("series as product_id"),
        step_to_date().alias("forecast_date"),
        *_FORECAST_COLUMNS,
    )


def _array_to_columns(array_column: str, prefix: str, num_columns: int) -> list[Column]:
    return [
        get(array_column, index).alias(f"{prefix}_{index + 1}")
        for index in range(num_columns)
    ]


def forecast_order_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all candidate models for each category, for inspecting model selection.

    Returns one row per seasonality and ARIMA order (p, d, q), with its coefficients and its rank by AICc. A
    candidate whose ``status`` is not ``usable`` has no rank.
    """
    series = category_series(
        read_events(spark, data_dir), read_products(spark, data_dir)
    )
    search_space = replace(
        DAILY_SEARCH_SPACE,
        seasonalities={"none": [], **DAILY_SEARCH_SPACE.seasonalities},
    )
    max_harmonics = max(map(len, search_space.seasonalities.values()))
    return fit_candidates(series, search_space).select(
        expr("series as category"),
        "seasonality",
        "p",
        "d",
        "q",
        "level",
        "slope",
        *_array_to_columns("ar", "ar", search_space.max_p),
        *_array_to_columns("ma", "ma", search_space.max_q),
        *_array_to_columns("cosines", "cosine", max_harmonics),
        *_array_to_columns("sines", "sine", max_harmonics),
        "observations",
        "variance",
        "log_likelihood",
        "aicc",
        "status",
        "rank",
        expr("rank <=> 1 as is_chosen"),
    )
