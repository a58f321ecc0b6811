"""Forecasts from the coefficients of stored models, in built-in expressions only."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_prepend,
    coalesce,
    col,
    cos,
    expr,
    get,
    greatest,
    lit,
    sin,
    sqrt,
    transform,
)

from tillwise.forecasting.components import interval_z_score

# Even the quietest season is taken to have this share of the average variance.
_MIN_VARIANCE_SHARE = 0.1


def _array_sum(values: Column | str, term: Callable[..., Column]) -> Column:
    """The sum of a function of each element of an array, or of each element and its index."""
    return aggregate(
        transform(values, term), lit(0.0), lambda total, value: total + value
    )


def _element_or_zero(values: Column | str, index: Column) -> Column:
    return coalesce(get(values, index), lit(0.0))


def _dot_product(weights: Column | str, newest_first: Column | str) -> Column:
    return _array_sum(
        weights, lambda weight, index: weight * _element_or_zero(newest_first, index)
    )


def _extend_arma(
    start: Column, moving_average: Callable[[Column], Column], horizon: int
) -> Column:
    """The array ``start``, newest first, continued by the AR terms plus the ``moving_average`` of each step ahead."""
    return aggregate(
        expr(f"sequence(1, {horizon})"),
        start.cast("array<double>"),
        lambda path, ahead: array_prepend(
            path, _dot_product("integrated_ar", path) + moving_average(ahead)
        ),
    )


def _seasonal_component() -> Column:
    def wave(cycles: Column, index: Column) -> Column:
        angle = 2 * math.pi * cycles * expr("horizon / period")
        return _element_or_zero("cosines", index) * cos(angle) + _element_or_zero(
            "sines", index
        ) * sin(angle)

    return _array_sum("cycles", wave)


def _standard_error() -> Column:
    """Of a forecast, from the shocks that are still to come and from the uncertainty of trend and season."""
    shocks = _array_sum(
        expr("slice(responses, -horizon, horizon)"),
        lambda response: response * response,
    )
    fit = expr(
        "(1 + 2 * size(cycles) + 12 * pow(0.5 + reach / observations, 2)) / observations"
    )
    in_this_season = greatest(
        expr("1 + variance_growth * seasonal"), lit(_MIN_VARIANCE_SHARE)
    )
    return sqrt(col("variance") * (shocks * in_this_season + fit))


def forecast(models: DataFrame, horizon: int, level: float = 0.95) -> DataFrame:
    """For each model and each of the next ``horizon`` steps, ``forecast_value``, ``lower_bound`` and ``upper_bound``.

    The value is the sum of ``trend``, ``seasonal`` and ``short_term``, what remains of the latest deviations,
    except that a series which was never negative is not forecast to be.
    """
    errors = _extend_arma(
        col("recent_errors"),
        lambda ahead: _dot_product(F.slice("ma", ahead, col("q")), "recent_shocks"),
        horizon,
    )
    responses_to_a_shock = _extend_arma(
        lit([1.0]), lambda ahead: _element_or_zero("ma", ahead - 1), horizon
    )
    damped_steps = _array_sum(
        expr("sequence(1, horizon)"), lambda ahead: F.pow("damping", ahead)
    )
    centre = expr("trend + seasonal + short_term")
    margin = col("margin")
    return (
        models.withColumns({"errors": errors, "responses": responses_to_a_shock})
        .withColumn("horizon", expr(f"explode(sequence(1, {horizon}))"))
        .withColumn("reach", damped_steps)
        .withColumn("trend", expr("level + slope * reach"))
        .withColumn("seasonal", _seasonal_component())
        .withColumn("short_term", expr(f"errors[{horizon} - horizon]"))
        .withColumn("margin", interval_z_score(level) * _standard_error())
        .select(
            "series",
            "trained_through",
            expr("trained_through + horizon as step"),
            "horizon",
            "trend",
            "seasonal",
            "short_term",
            greatest(centre, "floor").alias("forecast_value"),
            greatest(centre - margin, "floor").alias("lower_bound"),
            greatest(centre + margin, "floor").alias("upper_bound"),
        )
    )
