"""SARIMA forecasting as an Arrow UDF, since Spark has no built-in for the recursion."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from wattloom.functions.lists import list_lengths, to_lists, to_matrix
from wattloom.functions.models import residual_lags
from wattloom.settings import LARGEST_ORDER, SEASON_HOURS, WARM_UP_HOURS

_MAX_TERMS = tuple(LARGEST_ORDER)
_LAGS = np.array(residual_lags(LARGEST_ORDER.p, LARGEST_ORDER.seasonal_p))
# Number of series forecast per vectorized block, which bounds worker memory.
_BLOCK_SIZE = 1024


def forecast_series(values: Column, model: Column, steps: Column) -> Column:
    """Forecast the next ``steps`` hours, returning ``mean`` and ``standard_error`` arrays.

    Residuals are zero during the warm-up period and over the forecast horizon. Both arrays are
    empty if the model is null or the series is shorter than the warm-up period.
    """
    return F.arrow_udf(
        project_batch, "mean array<double>, standard_error array<double>"
    )(values, model, steps)


def project_batch(series: pa.Array, models: pa.Array, steps: pa.Array) -> pa.Array:
    """Compute ``forecast_series`` for Arrow arrays that are already in a Python worker."""
    blocks = [
        slice(start, start + _BLOCK_SIZE)
        for start in range(0, len(series), _BLOCK_SIZE)
    ]
    with np.errstate(all="ignore"):
        return pa.concat_arrays(
            [
                _forecast_block(series[block], models[block], steps[block])
                for block in blocks
            ]
        )


def _forecast_block(series: pa.Array, models: pa.Array, steps: pa.Array) -> pa.Array:
    can_forecast = models.is_valid().to_numpy(zero_copy_only=False) & (
        list_lengths(series) >= WARM_UP_HOURS
    )
    n_steps = np.where(can_forecast, steps.to_numpy(), 0)
    *coeff_arrays, sigma2 = models.flatten()
    # Zero-pad the coefficients so that models of different orders can be vectorized together.
    ar, (ma,), seasonal_ar = (
        to_matrix(coeffs, max_terms).T
        for coeffs, max_terms in zip(coeff_arrays, _MAX_TERMS)
    )
    ar_poly, seasonal_poly = (
        np.vstack([np.ones(len(series)), -coeffs]) for coeffs in (ar, seasonal_ar)
    )
    weights = (seasonal_poly[:, None] * ar_poly[None, :]).reshape(len(_LAGS), -1)
    values = np.ascontiguousarray(to_matrix(series, WARM_UP_HOURS, align_end=True).T)

    shocks = np.zeros((n_steps.max(initial=2), len(series)))
    if ma[n_steps > 0].any():
        shocks[0] = ma * _last_residual(values, list_lengths(series), weights, ma)
    mean = _run_ar_recursion(values[-WARM_UP_HOURS:], weights, shocks)
    shocks[0], shocks[1] = 1.0, ma
    impulse_response = _run_ar_recursion(
        np.zeros((WARM_UP_HOURS, len(series))), weights, shocks
    )
    standard_error = np.sqrt(
        sigma2.to_numpy(zero_copy_only=False) * np.cumsum(impulse_response**2, axis=0)
    )
    return pa.StructArray.from_arrays(
        [to_lists(mean.T, n_steps), to_lists(standard_error.T, n_steps)],
        ["mean", "standard_error"],
    )


def _last_residual(
    values: np.ndarray, lengths: np.ndarray, weights: np.ndarray, ma: np.ndarray
) -> np.ndarray:
    seasonal_diff = values[SEASON_HOURS:] - values[:-SEASON_HOURS]
    warm_up_end = len(values) - lengths + WARM_UP_HOURS
    residual = np.zeros(len(lengths))
    for hour in range(WARM_UP_HOURS, len(values)):
        filtered = (weights * seasonal_diff[hour - SEASON_HOURS - _LAGS]).sum(axis=0)
        residual = np.where(hour >= warm_up_end, filtered - ma * residual, 0.0)
    return residual


def _run_ar_recursion(
    history: np.ndarray, weights: np.ndarray, shocks: np.ndarray
) -> np.ndarray:
    """Compute the values after ``history[hour, series]``, with ``shocks`` as the model's right-hand side."""
    values = np.vstack([history, shocks])
    seasonal_diff = np.zeros(values.shape)
    seasonal_diff[SEASON_HOURS : len(history)] = (
        history[SEASON_HOURS:] - history[:-SEASON_HOURS]
    )
    for hour, shock in enumerate(shocks, start=len(history)):
        seasonal_diff[hour] = shock - (
            weights[1:] * seasonal_diff[hour - _LAGS[1:]]
        ).sum(axis=0)
        values[hour] = values[hour - SEASON_HOURS] + seasonal_diff[hour]
    return values[len(history) :]
