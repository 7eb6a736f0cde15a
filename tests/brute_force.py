"""Brute-force reference implementations of the models and statistical tests, sharing no code with the library."""

import math
from collections import defaultdict
from datetime import datetime, timedelta
from fractions import Fraction
from functools import cache
from itertools import accumulate, product

import numpy as np

from tests.support import NOW, run_sql

HOUR = timedelta(hours=1)
ORDERS = {1: (1, 0, 1), 2: (2, 0, 1), 3: (2, 0, 2), 4: (2, 1, 2), 5: (3, 0, 2)}


@cache
def hourly_sums(
    data_dir: str, gold: str = "FROM hourly_energy"
) -> dict[int, dict[datetime, float]]:
    values = defaultdict(lambda: defaultdict(list))
    for row in run_sql(data_dir, gold):
        if row["consumption_kwh"] is not None and math.isfinite(row["consumption_kwh"]):
            values[row["meter_id"]][row["hour_ts"]].append(row["consumption_kwh"])
    return {
        meter_id: {hour: round(math.fsum(kwh), 6) for hour, kwh in kwh_by_hour.items()}
        for meter_id, kwh_by_hour in values.items()
    }


def prepared_series(
    sums: dict, until: datetime = NOW
) -> dict[int, tuple[datetime, np.ndarray]]:
    """Return each meter's last observed hour and its hourly series, with gaps interpolated and outliers clipped."""
    prepared = {}
    for meter_id, kwh_by_hour in sums.items():
        observed_hours = sorted(
            hour for hour in kwh_by_hour if until - 504 * HOUR <= hour < until
        )
        if observed_hours:
            offsets = [(hour - observed_hours[0]) // HOUR for hour in observed_hours]
            values = (
                np.interp(
                    range(offsets[-1] + 1),
                    offsets,
                    [kwh_by_hour[hour] for hour in observed_hours],
                )
                .round(9)
                .clip(0)
            )
            q1, q3 = np.quantile(values, [0.25, 0.75])
            prepared[meter_id] = observed_hours[-1], values.clip(max=q3 + 3 * (q3 - q1))
    return prepared


def select_models(data_dir: str, known_by: datetime | None = None) -> dict[int, dict]:
    """Return the selected model for each meter, including its ``run_id``."""
    runs_by_meter = defaultdict(list)
    for run in run_sql(data_dir, "SELECT * EXCLUDE (candidates) FROM model_runs"):
        if known_by is None or run["started_at"] <= known_by:
            runs_by_meter[run["meter_id"]].append(run)
    models = {}
    for meter_id, runs in runs_by_meter.items():
        registered_runs = sorted(
            (run for run in runs if run["registry_version"] is not None),
            key=lambda run: (run["registry_version"], run["run_id"]),
        )
        training_runs = sorted(
            (run for run in runs if run["phase"] == "train"),
            key=lambda r: (r["started_at"], r["run_id"]),
        )
        for run in training_runs[-20:] + registered_runs[-1:]:
            if _is_loadable(run["fitted"]):
                models[meter_id] = run["fitted"] | {"run_id": run["run_id"]}
    return models


def _is_loadable(model: dict | None) -> bool:
    if model is None or None in model.values():
        return False
    params = [*model["ar"], *model["ma"], *model["seasonal_ar"], model["sigma2"]]
    is_supported_order = (
        len(model["ar"]) <= 3
        and len(model["ma"]) <= 1
        and len(model["seasonal_ar"]) <= 2
    )
    return (
        is_supported_order
        and all(x is not None and math.isfinite(x) for x in params)
        and model["sigma2"] >= 0
    )


def label(model: dict) -> str:
    return f"SARIMA({len(model['ar'])}, 0, {len(model['ma'])})x({len(model['seasonal_ar'])}, 1, 0, 24)"


def _lag_weights(model: dict, differenced: bool = True) -> np.ndarray:
    """Return the expanded AR coefficients that predict the current value from lags of 1, 2, ... hours."""
    seasonal_polynomial = np.zeros(24 * len(model["seasonal_ar"]) + 1)
    seasonal_polynomial[::24] = [1, *(-c for c in model["seasonal_ar"])]
    polynomial = np.convolve([1, *(-c for c in model["ar"])], seasonal_polynomial)
    return -(
        np.convolve(polynomial, [1, *[0] * 23, -1]) if differenced else polynomial
    )[1:]


def compute_residuals(values: np.ndarray, model: dict) -> np.ndarray:
    weights = _lag_weights(model)[::-1]
    ma = sum(model["ma"])
    residuals = np.zeros(len(values))
    for hour in range(75, len(values)):
        residuals[hour] = (
            values[hour]
            - weights @ values[hour - len(weights) : hour]
            - ma * residuals[hour - 1]
        )
    return residuals


def residual_variance(values: np.ndarray, model: dict) -> float:
    return float(np.mean(compute_residuals(values, model)[75:] ** 2))


def extend_series(values, shocks, model: dict) -> np.ndarray:
    """Extend the series to the length of ``shocks`` and return only the new values."""
    weights = _lag_weights(model)[::-1]
    ma = sum(model["ma"])
    n_observed = len(values)
    values = list(values)
    for hour in range(n_observed, len(shocks)):
        values.append(
            weights @ values[hour - len(weights) :]
            + shocks[hour]
            + ma * shocks[hour - 1]
        )
    return np.array(values[n_observed:])


def means(values: np.ndarray, model: dict, steps: int) -> np.ndarray:
    return extend_series(
        values, [*compute_residuals(values, model), *[0] * steps], model
    )


def forecasts(series: dict, models: dict, forecast_date: datetime = NOW) -> list[dict]:
    rows = []
    for meter_id, (last_hour, values) in series.items():
        if meter_id in models and len(values) >= 75:
            model = models[meter_id]
            impulse_response = extend_series([0] * 75, [*[0] * 75, 1, *[0] * 71], model)
            margins = 1.2815515655 * np.sqrt(
                model["sigma2"] * np.cumsum(impulse_response**2)
            )
            rows += [
                {
                    "meter_id": meter_id,
                    "forecast_date": forecast_date,
                    "hour_ts": last_hour + step * HOUR,
                    "predicted_kwh": round(max(mean, 0.0), 9),
                    "lower_kwh": round(max(mean - margin, 0.0), 9),
                    "upper_kwh": round(mean + margin, 9),
                    "model_order": label(model),
                }
                for step, (mean, margin) in enumerate(
                    zip(means(values, model, 72), margins), start=1
                )
            ]
    return rows


def holdout_metrics(values: np.ndarray, model: dict) -> dict:
    train, holdout = np.split(values, [7 * len(values) // 10])
    errors = np.abs(holdout - means(train, model, len(holdout)).clip(0))
    is_positive = holdout > 0
    return {
        "test_mae": errors.mean(),
        "test_rmse": math.sqrt(np.mean(errors**2)),
        "test_mape": (
            100 * np.mean(errors[is_positive] / holdout[is_positive])
            if is_positive.any()
            else None
        ),
    }


def grid_search_min_variance(
    series: list[np.ndarray], p: int, seasonal_p: int, warm_up: int = 75
) -> float:
    """Return the minimum mean squared residual of a single model fitted to all the series.

    Seasonal AR coefficients use a coarse-to-fine grid search; non-seasonal ones use least squares at each point.
    """
    seasonal_diffs = [
        np.concatenate([np.zeros(24), values[24:] - values[:-24]]) for values in series
    ]
    lagged = np.array(
        [
            [
                np.concatenate(
                    [w[warm_up - lag : len(w) - lag] for w in seasonal_diffs]
                )
                for lag in range(seasonal_lag, seasonal_lag + p + 1)
            ]
            for seasonal_lag in range(0, 24 * seasonal_p + 1, 24)
        ]
    )

    def variance_at(seasonal_ar: np.ndarray) -> float:
        target, *regressors = np.tensordot([1, *-seasonal_ar], lagged, 1)
        design = np.transpose(regressors)
        return float(
            np.mean((target - design @ np.linalg.lstsq(design, target)[0]) ** 2)
        )

    best = min(
        map(np.array, product(np.linspace(-2, 2, 17), repeat=seasonal_p)),
        key=variance_at,
    )
    directions = np.array(list(product((0, -1, 1), repeat=seasonal_p)))
    step = 0.125
    while step > 1e-6 and variance_at(best) > 1e-14:
        candidate = min(best + step * directions, key=variance_at)
        best, step = candidate, step / 2 if (candidate == best).all() else step
    return variance_at(best)


def state_space_likelihood(values: np.ndarray, model: dict) -> tuple[float, int]:
    """Run a dense Kalman filter on the seasonal differences, using an approximate diffuse prior.

    Returns the log-likelihood and the number of observations, both excluding the burn-in period.
    """
    weights = _lag_weights(model, differenced=False)
    state_dim = max(len(weights), len(model["ma"]) + 1)
    transition = np.eye(state_dim, k=1)
    shock_loading = np.zeros(state_dim)
    transition[: len(weights), 0], shock_loading[: len(model["ma"]) + 1] = weights, [
        1,
        *model["ma"],
    ]
    state = np.zeros(state_dim)
    covariance = 1e9 * np.eye(state_dim)
    log_likelihoods = []
    for seasonal_diff in values[24:] - values[:-24]:
        innovation = seasonal_diff - state[0]
        variance = covariance[0, 0] * model["sigma2"]
        log_likelihoods.append(
            -(math.log(2 * math.pi * variance) + innovation**2 / variance) / 2
        )
        gain = covariance[:, 0] / covariance[0, 0]
        state = transition @ (state + gain * innovation)
        covariance = transition @ (
            covariance - np.outer(gain, covariance[0])
        ) @ transition.T + np.outer(shock_loading, shock_loading)
    return sum(log_likelihoods[state_dim:]), len(log_likelihoods) - state_dim


def ks_statistic(first, second) -> Fraction:
    pooled = np.concatenate([first, second])
    first_ranks, second_ranks = (
        np.searchsorted(np.sort(sample), pooled, "right") for sample in (first, second)
    )
    return Fraction(
        int(np.abs(first_ranks * len(second) - second_ranks * len(first)).max()),
        len(first) * len(second),
    )


@cache
def ks_pvalue(statistic: Fraction, n: int, m: int) -> float:
    """Compute the exact two-sample KS p-value from an integer count of lattice paths that stay below the statistic."""
    bound, paths = int(statistic * n * m), {0: 1}
    for i in range(n + 1):
        in_bounds = np.flatnonzero(
            np.abs(i * m - np.arange(m + 1) * n) < bound
        ).tolist()
        paths = dict(zip(in_bounds, accumulate(paths.get(j, 0) for j in in_bounds)))
    return float(1 - Fraction(paths.get(m, 0), math.comb(n + m, n)))


def run_drift_tests(sums: dict, until: datetime = NOW) -> list[dict]:
    rows = []
    for meter_id, (_, values) in prepared_series(sums, until).items():
        reference = [
            kwh
            for hour, kwh in sums[meter_id].items()
            if until - 1008 * HOUR <= hour < until - 504 * HOUR
        ]
        statistic = ks_statistic(values.round(6), reference) if reference else None
        pvalue = (
            round(ks_pvalue(statistic, len(values), len(reference)), 9)
            if reference
            else None
        )
        rows.append(
            {
                "meter_id": meter_id,
                "n_current": len(values),
                "n_reference": len(reference),
                "ks_statistic": float(statistic) if reference else None,
                "ks_pvalue": pvalue,
                "drift_detected": bool(reference) and pvalue < 0.05,
            }
        )
    return rows
