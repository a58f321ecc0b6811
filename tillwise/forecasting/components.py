"""Time series decomposition (trend, seasonality and remainder), outlier clipping and anomaly detection."""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    median,
    pmod,
    regr_slope,
    sqrt,
    stddev_pop,
    when,
)

from tillwise.forecasting.series import (
    DAYS_PER_WEEK,
    Series,
    category_series,
    daily_series,
    step_to_date,
)
from tillwise.plans.revenue import revenue_by_day
from tillwise.sources.inputs import read_events, read_products

# Scale factor from median absolute deviation (MAD) to standard deviation, assuming normally distributed noise.
_SIGMA_PER_MAD = 1 / NormalDist().inv_cdf(0.75)


def interval_z_score(confidence_level: float) -> float:
    """Return the z-score for a two-sided normal interval at the given confidence level."""
    return NormalDist().inv_cdf((1 + confidence_level) / 2)


def _series_window(keys: Sequence[str] = ("series",)) -> WindowSpec:
    return Window.partitionBy(*keys)


def _season_window(period: int, keys: Sequence[str] = ("series",)) -> WindowSpec:
    return Window.partitionBy(*keys, pmod("step", lit(period)))


def _trend_line(value_col: str, window: WindowSpec) -> Column:
    """Return the mean-centered least-squares linear trend of ``value_col`` over ``window``."""
    slope = coalesce(regr_slope(value_col, "step").over(window), lit(0.0))
    return slope * (col("step") - avg("step").over(window))


def _clip(value_col: str, limit: Column) -> Column:
    return greatest(-limit, least(col(value_col), limit))


def decompose(series: Series) -> DataFrame:
    """Compute the classical additive decomposition of daily series using a centered seven-day moving average."""
    centered_window = (
        _series_window()
        .orderBy("step")
        .rowsBetween(-(DAYS_PER_WEEK // 2), DAYS_PER_WEEK // 2)
    )
    first_week_effect = when(col("step") < series.first + DAYS_PER_WEEK, col("effect"))
    return (
        series.if_at_least(2 * DAYS_PER_WEEK - 1)
        .points.withColumn(
            "trend",
            when(
                count("*").over(centered_window) == DAYS_PER_WEEK,
                avg("revenue").over(centered_window),
            ),
        )
        .withColumn(
            "effect", avg(expr("revenue - trend")).over(_season_window(DAYS_PER_WEEK))
        )
        .withColumn(
            "seasonal", col("effect") - avg(first_week_effect).over(_series_window())
        )
        .selectExpr(
            "series",
            "step",
            "revenue",
            "trend",
            "seasonal",
            "revenue - trend - seasonal as remainder",
        )
    )


def revenue_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's daily revenue into trend, weekly seasonality and remainder.

    The trend is null for the first and last three days, where the centered window is incomplete.
    """
    return decompose(
        category_series(read_events(spark, data_dir), read_products(spark, data_dir))
    ).select(
        expr("series as category"),
        step_to_date().alias("sale_date"),
        expr("revenue as total_revenue"),
        "trend",
        "seasonal",
        "remainder",
    )


def clip_outliers(
    points_df: DataFrame, keys: Sequence[str], period: int, z_threshold: float = 3.0
) -> DataFrame:
    """Clip large residuals from trend and seasonality so that a one-off spike is not fitted as a weekly pattern.

    ``keys`` identify a series. The clipped excess is redistributed evenly across it, preserving its total and mean.
    """
    window = _series_window(keys)
    return (
        points_df.withColumn("noise", col("revenue") - _trend_line("revenue", window))
        .withColumn(
            "noise", col("noise") - avg("noise").over(_season_window(period, keys))
        )
        .withColumn(
            "excess",
            col("noise")
            - _clip("noise", z_threshold * stddev_pop("noise").over(window)),
        )
        .withColumn("revenue", expr("revenue - excess") + avg("excess").over(window))
        .drop("noise", "excess")
    )


def find_anomalies(series: Series, confidence_level: float = 0.95) -> DataFrame:
    """Estimate expected daily revenue with lower and upper bounds, and flag days that fall outside them.

    Day-of-week levels use medians, while the trend and standard deviation use residuals clipped at a multiple of the
    MAD, so outages and spikes have little effect on the bounds.
    """
    weekday_window = _season_window(DAYS_PER_WEEK)
    robust_sigma = _SIGMA_PER_MAD * median(F.abs("noise")).over(_series_window())
    clipped_rms = sqrt(avg(expr("tamed * tamed")).over(_series_window()))
    min_margin = lit(0.005)
    return (
        series.if_at_least(4 * DAYS_PER_WEEK)
        .points.withColumn(
            "noise", col("revenue") - median("revenue").over(weekday_window)
        )
        .withColumn("tamed", _clip("noise", 2 * robust_sigma))
        .withColumn("trend", _trend_line("tamed", _series_window()))
        .withColumn(
            "expected",
            col("trend") + median(expr("revenue - trend")).over(weekday_window),
        )
        .withColumn("noise", expr("revenue - expected"))
        .withColumn("tamed", _clip("noise", 3 * robust_sigma))
        .withColumn(
            "margin",
            greatest(interval_z_score(confidence_level) * clipped_rms, min_margin),
        )
        .withColumns(
            {
                "lower_bound": expr("expected - margin"),
                "upper_bound": expr("expected + margin"),
            }
        )
        .select("series", "step", "revenue", "expected", "lower_bound", "upper_bound")
        .withColumn(
            "is_anomaly", expr("revenue not between lower_bound and upper_bound")
        )
    )


def revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days with unusually high or low total revenue.

    Returns every day with its expected revenue and 95% bounds, or no rows if sales span less than four weeks.
    """
    return find_anomalies(
        daily_series(revenue_by_day(read_events(spark, data_dir)))
    ).select(
        step_to_date().alias("sale_date"),
        expr("revenue as total_revenue"),
        expr("expected as expected_revenue"),
        "lower_bound",
        "upper_bound",
        "is_anomaly",
    )
