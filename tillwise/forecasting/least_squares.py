"""Numerical model-fitting routines that run inside Spark tasks.

This module has no internal dependencies, so it can be shipped with the task to executors without the package installed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd

# Fits with a root modulus above this threshold are effectively non-stationary or non-invertible.
_MAX_ROOT = 0.99
_MIN_VARIANCE = 1e-12

USABLE = "usable"


def _solve_least_squares(
    design_matrix: np.ndarray, target: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    coefficients = np.linalg.lstsq(design_matrix, target, rcond=None)[0]
    return coefficients, target - design_matrix @ coefficients


def _build_lag_matrix(values: np.ndarray, num_lags: int) -> np.ndarray:
    """Build a matrix with one column per lag from 1 to ``num_lags``, zero-padded before the start of the series."""
    padded = np.concatenate([np.zeros(num_lags), values])
    return np.lib.stride_tricks.sliding_window_view(padded, num_lags + 1)[:, :num_lags][
        :, ::-1
    ]


def _fit_arma(
    values: np.ndarray, p: int, q: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
    """Fit an ARMA(p, q) model using the two-stage regression of Hannan and Rissanen (1982).

    Returns the AR coefficients, the MA coefficients and the innovations (one-step errors, or None if unstable).
    """
    _, initial_innovations = _solve_least_squares(
        _build_lag_matrix(values, min(len(values) // 4, 12)), values
    )
    coefficients, _ = _solve_least_squares(
        np.hstack(
            [_build_lag_matrix(values, p), _build_lag_matrix(initial_innovations, q)]
        ),
        values,
    )
    ar, ma = coefficients[:p], coefficients[p:]
    if any(
        abs(root) > _MAX_ROOT
        for lag_coefficients in (-ar, ma)
        for root in np.roots([1, *lag_coefficients])
    ):
        return ar, ma, None
    innovations = [0.0] * q
    ma_weights = list(enumerate(ma.tolist(), start=1))
    for ar_residual in (values - _build_lag_matrix(values, p) @ ar).tolist():
        innovations.append(
            ar_residual - sum(weight * innovations[-lag] for lag, weight in ma_weights)
        )
    return ar, ma, np.array(innovations[q:])


def _estimate_variance_growth(
    innovations: np.ndarray, seasonal: np.ndarray, variance: float
) -> float:
    """Estimate the relative increase in variance per unit of seasonal effect.

    Revenue is heteroscedastic: peak hours have much higher variance than off-peak hours.
    """
    if variance <= _MIN_VARIANCE:
        return 0.0
    (growth,), _ = _solve_least_squares(
        seasonal[:, np.newaxis], innovations**2 / variance - 1
    )
    return max(growth, 0.0)


def fit_orders(
    revenue: np.ndarray,
    period: int,
    harmonics: Sequence[int],
    orders: Sequence[Sequence[int]],
) -> Iterator[dict]:
    """Regress a series on a linear trend and Fourier terms, then fit each ARIMA order to the residuals.

    Yields one result per order. Results with ``status`` ``unstable`` or ``too_few_points`` have no fit metrics.

    The time index is 0 at the last observation, so ``level`` is the trend value at that point. ``harmonics`` holds the
    Fourier frequencies in cycles per ``period``.
    """
    num_obs = len(revenue)
    time_index = np.arange(1 - num_obs, 1)
    angles = 2 * np.pi * np.outer(time_index, harmonics) / period
    coefficients, residuals = _solve_least_squares(
        np.column_stack([np.ones(num_obs), time_index, np.cos(angles), np.sin(angles)]),
        revenue,
    )
    cos_coefficients, sin_coefficients = np.split(coefficients[2:], 2)
    seasonal = np.cos(angles) @ cos_coefficients + np.sin(angles) @ sin_coefficients
    for p, d, q in orders:
        num_params = len(coefficients) + p + q + 1
        candidate = {"p": p, "d": d, "q": q, "observations": num_obs}
        candidate |= {
            "level": coefficients[0],
            "slope": coefficients[1],
            "cosines": cos_coefficients,
            "sines": sin_coefficients,
        }
        if num_obs <= num_params + 1:
            yield candidate | {"status": "too_few_points"}
            continue
        ar, ma, innovations = _fit_arma(
            np.diff(residuals, d, prepend=np.zeros(d)), p, q
        )
        candidate |= {"ar": ar, "ma": ma}
        if innovations is None:
            yield candidate | {"status": "unstable"}
            continue
        variance = max(np.mean(innovations**2), _MIN_VARIANCE)
        log_likelihood = -num_obs / 2 * (np.log(2 * np.pi * variance) + 1)
        yield candidate | {
            "status": USABLE,
            "integrated_ar": -np.convolve([1.0, *-ar], np.poly([1.0] * d))[1:],
            "recent_errors": residuals[::-1][: p + d].tolist(),
            "recent_shocks": innovations[::-1][:q].tolist(),
            "variance": variance * num_obs / (num_obs - num_params + 1),
            "variance_growth": _estimate_variance_growth(
                innovations, seasonal, variance
            ),
            "log_likelihood": log_likelihood,
            "aicc": -2 * log_likelihood
            + 2 * num_params * num_obs / (num_obs - num_params - 1),
        }


def fit_batches(
    batches: Iterator[pd.DataFrame],
    arma_orders: Sequence[tuple[int, int]],
    columns: Sequence[str],
) -> Iterator[pd.DataFrame]:
    """Fit every ARMA order to each input row and yield batches with one row per fit.

    Input rows must have ``revenue``, ``period``, ``cycles`` and ``d``. Other columns are passed through.
    """
    for batch in batches:
        fits = []
        for row in batch.to_dict("records"):
            revenue, orders = row.pop("revenue"), [
                (p, row["d"], q) for p, q in arma_orders
            ]
            row = dict.fromkeys(columns) | row
            fits += [
                row | fit
                for fit in fit_orders(revenue, row["period"], row["cycles"], orders)
            ]
        if fits:
            yield pd.DataFrame(fits)
