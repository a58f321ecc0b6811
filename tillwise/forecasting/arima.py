"""Automatic revenue model selection: linear trend and Fourier seasonality with ARIMA errors.

Spark clips outliers, runs a distributed grid search over series, training cutoffs, seasonal terms and differencing
orders, and selects the fit with the lowest AICc (Hyndman and Khandakar, 2008). Each model is stored as one table row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    explode,
    expr,
    inline,
    lit,
    row_number,
    size,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tillwise.forecasting import least_squares
from tillwise.forecasting.components import clip_outliers
from tillwise.forecasting.series import (
    HOURS_PER_DAY,
    DAYS_PER_WEEK,
    HOURS_PER_WEEK,
    Series,
)

# Serialize the fitting code with each task so executors don't need this package installed.
cloudpickle.register_pickle_by_value(least_squares)

_HISTORY_KEYS = ["series", "trained_through"]

# Limit series length because each fit runs in a single task. This allows over a century of hourly data.
_MAX_STEPS = 1_000_000

_MODEL_SCHEMA = """
    series string, trained_through bigint, seasonality string, period int, cycles array<int>, floor double,
    p int, d int, q int, level double, slope double, cosines array<double>, sines array<double>,
    ar array<double>, ma array<double>, integrated_ar array<double>,
    recent_errors array<double>, recent_shocks array<double>,
    observations int, variance double, variance_growth double, log_likelihood double, aicc double, status string
"""


@dataclass(frozen=True)
class SearchSpace:
    """Hyperparameter search space for a time series.

    ``seasonalities`` maps each name to its Fourier frequencies, in cycles per ``period`` steps. ``damping`` is the
    factor applied to the slope at each forecast step, since trends rarely persist.
    """

    period: int
    seasonalities: Mapping[str, Sequence[int]]
    damping: float
    max_p: int = 2
    max_d: int = 1
    max_q: int = 2


def _daily_harmonic_cycles(num_harmonics: int) -> list[int]:
    return [DAYS_PER_WEEK * harmonic for harmonic in range(1, num_harmonics + 1)]


# Three weekly harmonics are enough to fit a separate level for each day of the week.
DAILY_SEARCH_SPACE = SearchSpace(
    DAYS_PER_WEEK,
    {"one_wave": [1], "two_waves": [1, 2], "every_weekday": [1, 2, 3]},
    damping=0.97,
)

# Frequencies adjacent to the daily harmonics (sidebands) let the intraday profile vary by day of week.
HOURLY_SEARCH_SPACE = SearchSpace(
    HOURS_PER_WEEK,
    {
        "smooth_day": [1, 2, 3, *_daily_harmonic_cycles(6)],
        "sharp_day": [1, 2, 3, *_daily_harmonic_cycles(11)],
        "day_by_weekday": [1, 2, 3, 5, 6, 8, 9, 13, 15, *_daily_harmonic_cycles(11)],
    },
    damping=DAILY_SEARCH_SPACE.damping ** (1 / HOURS_PER_DAY),
)


def _build_training_histories(
    series: Series, period: int, origins: Sequence[int]
) -> DataFrame:
    """Collect each series up to each origin into an outlier-clipped array, dropping those shorter than two periods."""
    points_by_origin_df = series.points.withColumn(
        "trained_through", explode(lit(list(origins)).cast("array<bigint>"))
    )
    return (
        clip_outliers(
            points_by_origin_df.where("step <= trained_through"), _HISTORY_KEYS, period
        )
        .groupBy(*_HISTORY_KEYS)
        .agg(expr("sort_array(collect_list(struct(step, revenue))).revenue as revenue"))
        .where(size("revenue") >= 2 * period)
        .selectExpr("*", "least(array_min(revenue), 0) as floor", f"{period} as period")
    )


def fit_candidates(
    series: Series, search_space: SearchSpace, origins: Sequence[int] | None = None
) -> DataFrame:
    """Fit all candidate models for each series and return them with their ``status``.

    Usable models get a ``rank`` by AICc, where 1 is best. Each step in ``origins`` (default: the last step) is an
    inclusive training cutoff, so later observations never leak into a fit.
    """
    if series.last - series.first >= _MAX_STEPS:
        raise ValueError(
            f"the series span {series.last - series.first + 1} steps: look for a stray timestamp"
        )
    seasonalities = [
        struct(
            lit(name).alias("seasonality"),
            lit(list(cycles)).cast("array<int>").alias("cycles"),
        )
        for name, cycles in search_space.seasonalities.items()
    ]
    grid_df = (
        _build_training_histories(
            series, search_space.period, [series.last] if origins is None else origins
        )
        .select("*", inline(array(*seasonalities)))
        .withColumn("d", expr(f"explode(sequence(0, {search_space.max_d}))"))
    )
    # The grid is small but CPU-intensive to fit, so set an explicit partition count to prevent AQE coalescing.
    repartitioned_df = grid_df.repartition(
        grid_df.sparkSession.sparkContext.defaultParallelism,
        *_HISTORY_KEYS,
        "seasonality",
        "d",
    )
    arma_orders = list(
        product(range(search_space.max_p + 1), range(search_space.max_q + 1))
    )
    schema = StructType.fromDDL(_MODEL_SCHEMA)
    candidates_df = repartitioned_df.mapInPandas(
        partial(
            least_squares.fit_batches, arma_orders=arma_orders, columns=schema.names
        ),
        schema,
    )
    rank_window = Window.partitionBy(*_HISTORY_KEYS).orderBy(
        asc_nulls_last("aicc"), "d", "p", "q", "seasonality"
    )
    rank = when(col("status") == least_squares.USABLE, row_number().over(rank_window))
    return candidates_df.withColumns(
        {"damping": lit(search_space.damping), "rank": rank}
    )


def train(
    series: Series, search_space: SearchSpace, origins: Sequence[int] | None = None
) -> DataFrame:
    """Return the best model for each series and origin, skipping series shorter than two periods."""
    return (
        fit_candidates(series, search_space, origins)
        .where("rank = 1")
        .drop("rank", "status")
    )
