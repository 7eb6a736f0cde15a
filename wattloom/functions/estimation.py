"""SARIMA coefficient estimation, the only iterative step of training.

The model's residual is linear in the hourly coefficients when the daily ones are fixed, and vice
versa. The sum of squared errors (SSE) can therefore be computed from a small matrix of lag *moments*
and minimised by alternating least squares (ALS). A moving-average (MA) term only changes the moments,
so its coefficient is found by a one-dimensional search.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from wattloom.functions.lists import list_lengths, to_lists, to_matrix
from wattloom.functions.models import MODEL_FIELDS, MODEL_TYPE, residual_lags
from wattloom.functions.projection import project_batch
from wattloom.settings import SEASON_HOURS, SarimaOrder

# Number of series per vectorised block, small enough to keep their lags in the CPU cache.
_BLOCK = 128
# ALS iterations before the step size starts growing, and before unconverged series are refined individually.
_PLAIN_SWEEPS, _JOINT_SWEEPS = 6, 200
# Above the first threshold a coefficient may be diverging; above the second, rounding error dominates the residuals.
_SUSPECT_COEFFICIENT = 20
_LARGEST_COEFFICIENT = 1e9
_STRIDE_GROWTH = 4
# Either polynomial can absorb a trend or a cycle, and each choice is a local minimum. Each is therefore
# initialised in turn with these filters, which remove nothing, a level, a trend, or a cycle of period 2, 3, 4 or 6.
_CYCLES = (
    (1,),
    (1, -1),
    (1, -2, 1),
    (1, 1),
    (1, 0, -1),
    (1, 2, 1),
    (1, 1, 1),
    (1, 0, 1),
    (1, -1, 1),
)
_MA_GRID = np.sin(np.linspace(-np.pi / 2, np.pi / 2, 13))
_MA_REFINEMENTS = 14
_GOLDEN_STEP = (3 - 5**0.5) / 2


def fit_sarima(
    values: Column, order: Column, warm_up: Column, steps: Column, exact: bool = False
) -> Column:
    """Fit a model of ``order``, a struct matching ``SarimaOrder``, to the hourly ``values`` after ``warm_up``.

    Returns the ``model``, whose ``sigma2`` is NaN if the fit fails, and its forecast ``means``
    for the next ``steps`` hours. By default the presample residual is assumed to be zero (conditional
    least squares). With ``exact`` it is treated as unknown, as in the state-space likelihood, and
    ``log_spread`` is the sum of the logs of the prediction variances, relative to ``sigma2``.
    """

    def estimate_batch(
        series: pa.Array, orders: pa.Array, warm_ups: pa.Array, horizons: pa.Array
    ) -> pa.Array:
        fit_specs = np.column_stack(
            [array.to_numpy() for array in (*orders.flatten(), warm_ups)]
        )
        models, log_spread = _fit_batch(series, fit_specs, exact)
        means = project_batch(series, models, horizons).field("mean")
        return pa.StructArray.from_arrays(
            [models, log_spread, means], ["model", "log_spread", "means"]
        )

    result_schema = f"model {MODEL_TYPE}, log_spread double, means array<double>"
    return F.arrow_udf(estimate_batch, result_schema)(values, order, warm_up, steps)


def fit_from_moments(moments: Column, order: SarimaOrder) -> Column:
    """Estimate ``ar``, ``seasonal_ar`` and ``sigma2`` from the mean cross-products at the order's ``residual_lags``."""
    p, seasonal_p = order.p, order.seasonal_p

    def solve_batch(flat_moments: pa.Array) -> pa.Array:
        shape = (seasonal_p + 1, p + 1) * 2
        hourly, daily, mse = _solve_ar_polynomials(
            to_matrix(flat_moments, np.prod(shape)).reshape(-1, *shape)
        )
        coefficients = [
            to_lists(-poly[:, 1:], np.full(len(flat_moments), poly.shape[1] - 1))
            for poly in (hourly, daily)
        ]
        return pa.StructArray.from_arrays(
            [*coefficients, pa.array(mse.clip(0))], ["ar", "seasonal_ar", "sigma2"]
        )

    return F.arrow_udf(
        solve_batch, "ar array<double>, seasonal_ar array<double>, sigma2 double"
    )(moments)


def _fit_batch(
    series: pa.Array, fit_specs: np.ndarray, exact: bool
) -> tuple[pa.Array, pa.Array]:
    """Fit each series using its row of ``fit_specs``: p, q, seasonal p and the warm-up length."""
    coefficients = [np.zeros((len(series), sizes.max())) for sizes in fit_specs.T[:3]]
    sigma2, log_spread = np.full((2, len(series)), np.nan)

    def fit_rows(rows: np.ndarray) -> None:
        try:
            *estimates, sigma2[rows], log_spread[rows] = _fit(
                series.take(rows), *fit_specs[rows[0]], exact
            )
        except np.linalg.LinAlgError:
            # Bisect to isolate the failing series, which stays NaN, and fit all the others.
            for half in np.array_split(rows, 2) if len(rows) > 1 else ():
                fit_rows(half)
            return
        for target, estimate in zip(coefficients, estimates):
            target[rows, : estimate.shape[1]] = estimate

    has_enough_data = list_lengths(series) > fit_specs[:, 3]
    with np.errstate(all="ignore"):
        for spec in np.unique(fit_specs[has_enough_data], axis=0):
            matching_rows = np.flatnonzero(
                has_enough_data & (fit_specs == spec).all(axis=1)
            )
            for block in np.array_split(
                matching_rows, math.ceil(len(matching_rows) / _BLOCK)
            ):
                fit_rows(block)
    models = pa.StructArray.from_arrays(
        [*map(to_lists, coefficients, fit_specs.T), pa.array(sigma2)], MODEL_FIELDS
    )
    return models, pa.array(log_spread)


def _fit(series: pa.Array, p: int, q: int, seasonal_p: int, warm_up: int, exact: bool):
    n_residuals = list_lengths(series) - warm_up
    columns, scale = _lag_columns(series, residual_lags(p, seasonal_p), warm_up, exact)
    shape = (seasonal_p + 1, p + 1)

    ma = np.zeros(len(series))
    moments, variance_product = _compute_moments(columns, ma, shape)
    hourly, daily, _ = _solve_ar_polynomials(moments)
    if q:

        def compute_deviance(candidate_ma: np.ndarray) -> np.ndarray:
            moments, variance_product = _compute_moments(
                _whiten(columns, candidate_ma), candidate_ma, shape
            )
            sse = _alternating_least_squares(moments, daily, tolerance=1e-9)[2]
            return n_residuals * np.log(sse.clip(1e-300)) + np.log(variance_product)

        ma = _search_ma_coefficient(compute_deviance, len(series))
        columns = _whiten(columns, ma)
        moments, variance_product = _compute_moments(columns, ma, shape)
        hourly, daily, _ = _alternating_least_squares(moments, daily)
    else:
        # The moments are too imprecise when the SSE only falls as coefficients diverge, so refine on the lagged data.
        for row in np.flatnonzero(
            np.abs(np.hstack([hourly, daily])).max(axis=1) > _SUSPECT_COEFFICIENT
        ):
            lagged = columns[:, row, :-1].reshape(-1, *shape)
            hourly[row], daily[row], _ = _refine_gauss_newton(
                lagged, hourly[row], daily[row]
            )

    # Compute residuals directly: with the moments, rounding error would dominate a near-perfect fit.
    weights = (daily[:, :, None] * hourly[:, None, :]).reshape(len(series), -1)
    residuals = np.einsum("hsl,sl->hs", columns[:, :, :-1], weights)
    presample_term = ma * (residuals * columns[:, :, -1]).sum(axis=0)
    sigma2 = (
        ((residuals**2).sum(axis=0) - presample_term**2 / variance_product)
        / n_residuals
        * scale**2
    )
    return (
        -hourly[:, 1:],
        ma[:, None][:, :q],
        -daily[:, 1:],
        sigma2,
        np.log(variance_product),
    )


def _lag_columns(series: pa.Array, lags: list[int], warm_up: int, exact: bool):
    """Build the lagged seasonal differences as ``[hour, series, lag]``, zero before a series' first residual.

    To avoid overflow, each series is divided by its scale, which is also returned. Non-finite
    series become zeros. With ``exact``, the last column flags the hour of the first residual.
    """
    values = np.ascontiguousarray(to_matrix(series, warm_up, align_end=True).T)
    seasonal_diff = values[SEASON_HOURS:] - values[:-SEASON_HOURS]
    hours = np.arange(warm_up, len(values))
    residual_index = hours[:, None] - (len(values) - list_lengths(series) + warm_up)
    lagged = np.array(
        [
            np.where(
                residual_index >= 0, seasonal_diff[hours - SEASON_HOURS - lag], 0.0
            )
            for lag in lags
        ]
    )
    scale = np.abs(lagged).max(axis=(0, 1))
    scaled = np.where((scale > 0) & (scale < np.inf), lagged / scale, 0.0)
    return np.stack([*scaled, exact & (residual_index == 0)], axis=2), scale


def _whiten(columns: np.ndarray, ma: np.ndarray) -> np.ndarray:
    """Apply each series' inverse MA filter to its columns."""
    whitened = columns.copy()
    gain = np.repeat(ma[:, None], columns.shape[2], axis=1)
    for previous, current in zip(whitened, whitened[1:]):
        current -= gain * previous
    return whitened


def _compute_moments(whitened: np.ndarray, ma: np.ndarray, shape: tuple[int, int]):
    """Return the summed cross-products of the lags and the product of the relative prediction variances.

    Given the observed lags, the only hidden state is the presample residual, whose impulse response
    is tracked by the last column. Integrating it out gives the same result as a Kalman filter.
    """
    gram = whitened.transpose(1, 2, 0) @ whitened.transpose(1, 0, 2)
    presample_term = ma[:, None] * gram[:, -1, :-1]
    variance_product = 1 + ma**2 * gram[:, -1, -1]
    moments = (
        gram[:, :-1, :-1]
        - presample_term[:, :, None]
        * presample_term[:, None, :]
        / variance_product[:, None, None]
    )
    return moments.reshape(-1, *shape, *shape), variance_product


def _search_ma_coefficient(deviance_fn, n_series: int) -> np.ndarray:
    """Find each series' best MA coefficient in [-1, 1] by grid search, then golden-section search."""
    grid_deviances = np.array([deviance_fn(np.full(n_series, ma)) for ma in _MA_GRID])
    best_index = grid_deviances.argmin(axis=0)
    low, best, high = (
        _MA_GRID.take(best_index + offset, mode="clip") for offset in (-1, 0, 1)
    )
    min_deviance = grid_deviances.min(axis=0)
    for _ in range(_MA_REFINEMENTS):
        candidate = best + _GOLDEN_STEP * np.where(
            high - best > best - low, high - best, low - best
        )
        deviance = deviance_fn(candidate)
        best, new_bound = np.where(
            deviance < min_deviance, (candidate, best), (best, candidate)
        )
        low, high = np.where(new_bound < best, (new_bound, high), (low, new_bound))
        min_deviance = np.minimum(min_deviance, deviance)
    return best


def _solve_ar_polynomials(moments: np.ndarray):
    """Return the best hourly and daily polynomials, and their SSE, over all starting points."""
    n_series, n_daily, n_hourly = moments.shape[:3]
    transposed_pairs = _reshape_moments(moments)[0].transpose(0, 2, 1)
    starts = _initial_polynomials(n_series, n_daily) + [
        _solve_factor(transposed_pairs, hourly)[0]
        for hourly in _initial_polynomials(n_series, n_hourly)
    ]
    solutions = _alternating_least_squares(
        np.concatenate([moments] * len(starts)), np.concatenate(starts)
    )
    best_rows = solutions[2].reshape(len(starts), n_series).argmin(
        axis=0
    ) * n_series + np.arange(n_series)
    return [array[best_rows] for array in solutions]


def _initial_polynomials(n_series: int, size: int) -> list[np.ndarray]:
    polynomials = sorted({(cycle + (0,) * size)[:size] for cycle in _CYCLES})
    return [np.tile(polynomial, (n_series, 1)) for polynomial in polynomials]


def _reshape_moments(moments: np.ndarray):
    """Return the moments as ``[series, pair of daily lags, pair of hourly lags]``, and their rounding error.

    Rounding can make a singular moment matrix slightly indefinite, leaving the SSE unbounded
    below. A ridge term just above the rounding error prevents that.
    """
    n_series, n_daily, n_hourly = moments.shape[:3]
    pairs = moments.transpose(0, 1, 3, 2, 4).reshape(n_series, n_daily**2, n_hourly**2)
    rounding_error = 1e-16 * pairs.max(axis=(1, 2)) + 1e-200
    return (
        pairs
        + 1000
        * rounding_error[:, None, None]
        * np.outer(np.eye(n_daily), np.eye(n_hourly)),
        rounding_error,
    )


def _alternating_least_squares(
    moments: np.ndarray, daily: np.ndarray, tolerance: float = 1e-13
):
    """Starting from ``daily``, alternately update the two polynomials until each series' SSE converges.

    Most series converge within a few iterations. Ill-conditioned ones converge slowly, so their step
    size grows while the SSE keeps improving, and the slowest are finished by ``_refine_gauss_newton``.
    """
    pairs, rounding_error = _reshape_moments(moments)
    daily = daily.astype(float)
    hourly, sse = _solve_factor(pairs, daily)
    active_rows = np.arange(len(moments))
    step_size = np.ones(len(moments))
    for iteration in range(_JOINT_SWEEPS):
        active_pairs = pairs[active_rows]
        step = (
            _solve_factor(active_pairs.transpose(0, 2, 1), hourly[active_rows])[0]
            - daily[active_rows]
        )
        new_daily = daily[active_rows] + step_size[:, None] * step
        new_hourly, new_sse = _solve_factor(active_pairs, new_daily)

        improvement = sse[active_rows] - new_sse
        for current, candidate in (
            (hourly, new_hourly),
            (daily, new_daily),
            (sse, new_sse),
        ):
            current[active_rows[improvement > 0]] = candidate[improvement > 0]
        is_improving = improvement > tolerance * new_sse + rounding_error[active_rows]
        # A larger step may have overshot, so only a unit step can confirm convergence.
        unconverged = is_improving | (step_size > 1)
        step_size = np.where(
            is_improving & (iteration >= _PLAIN_SWEEPS), _STRIDE_GROWTH * step_size, 1.0
        )
        active_rows = active_rows[unconverged]
        step_size = step_size[unconverged]
        if not len(active_rows):
            break
    for row in active_rows:
        shape = moments.shape[1:3]
        gram = (
            pairs[row]
            .reshape(np.repeat(shape, 2))
            .transpose(0, 2, 1, 3)
            .reshape(math.prod(shape), -1)
        )
        root = np.linalg.cholesky(gram).T.reshape(-1, *shape)
        hourly[row], daily[row], sse[row] = _refine_gauss_newton(
            root, hourly[row], daily[row]
        )
    return hourly, daily, sse


def _refine_gauss_newton(root: np.ndarray, hourly: np.ndarray, daily: np.ndarray):
    """Refine one series' fit by Gauss-Newton with variable projection until no step reduces the SSE.

    ``root[:, daily lag, hourly lag]`` is a square root of the moments. The polynomial with the larger
    coefficients is solved for exactly, so it may grow without bound while the other takes small steps.
    """
    if np.abs(daily).max() > np.abs(hourly).max():
        daily, hourly, sse = _refine_gauss_newton(
            root.transpose(0, 2, 1), daily, hourly
        )
        return hourly, daily, sse

    def solve_least_squares(columns: np.ndarray, target: np.ndarray) -> np.ndarray:
        norms = np.linalg.norm(columns, axis=0).clip(1e-13 * np.abs(root).max())
        return -np.linalg.lstsq(columns / norms, target, rcond=None)[0] / norms

    def compute_sse(hourly_poly: np.ndarray, daily_poly: np.ndarray) -> float:
        return float(((daily_poly @ root @ hourly_poly) ** 2).sum())

    sse = compute_sse(hourly, daily)
    while True:
        jacobian = np.hstack([(root @ hourly)[:, 1:], (daily @ root)[:, 1:]])
        step = np.append(
            0, solve_least_squares(jacobian, daily @ root @ hourly)[: len(daily) - 1]
        )
        for new_daily in (daily + step / 2**n_halvings for n_halvings in range(30)):
            design = new_daily @ root
            new_hourly = np.append(1, solve_least_squares(design[:, 1:], design[:, 0]))
            is_within_limit = (
                np.abs(new_hourly).max() * np.abs(new_daily).max()
                < _LARGEST_COEFFICIENT
            )
            if is_within_limit and compute_sse(new_hourly, new_daily) < sse * (
                1 - 1e-11
            ):
                break
        else:
            return hourly, daily, sse
        hourly, daily, sse = new_hourly, new_daily, compute_sse(new_hourly, new_daily)


def _solve_factor(pairs: np.ndarray, fixed_poly: np.ndarray):
    """Solve for one polynomial by least squares with the other fixed, and return it with its SSE."""
    size = math.isqrt(pairs.shape[2])
    outer = (fixed_poly[:, :, None] * fixed_poly[:, None, :]).reshape(
        len(fixed_poly), 1, -1
    )
    quadratic = (outer @ pairs).reshape(-1, size, size)
    free_poly = np.ones((len(fixed_poly), size))
    free_poly[:, 1:] = -np.linalg.solve(quadratic[:, 1:, 1:], quadratic[:, 1:, :1])[
        :, :, 0
    ]
    return free_poly, (quadratic[:, 0] * free_poly).sum(axis=1)
