"""Test that fitted models reach the brute-force optimum and report correct fit statistics."""

import math
from functools import cache
from statistics import mode

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from tests import brute_force
from tests.brute_force import (
    ORDERS,
    hourly_sums,
    grid_search_min_variance,
    prepared_series,
    residual_variance,
)
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    group_rows,
    collect_rows,
    collect_sorted_tuples,
)
from wattloom.functions import estimation
from wattloom.operators import fitting
from wattloom.plans import training

MODEL_FIELDS = ("ar", "ma", "seasonal_ar", "sigma2")
METRIC_FIELDS = ("test_mae", "test_rmse", "test_mape")


def select_fields(row: dict, names) -> dict:
    return {name: row[name] for name in names}


def model_from_flat_row(row: dict) -> dict:
    return {
        "ar": [row["ar1"], row["ar2"]],
        "ma": [],
        "seasonal_ar": [row["sar1"], row["sar2"]],
    }


def perturb_model(model: dict, delta: float):
    for field in MODEL_FIELDS[:3]:
        for index, sign in np.ndindex(len(model[field]), 2):
            yield model | {
                field: [
                    c + (i == index) * (-1) ** sign * delta
                    for i, c in enumerate(model[field])
                ]
            }


@cache
def least_for(values: tuple[float, ...], p: int, seasonal_p: int) -> float:
    return grid_search_min_variance([np.array(values)], p, seasonal_p)


def assert_least_squares(row: dict, values: np.ndarray) -> None:
    p, q, seasonal_p = ORDERS[row["candidate_idx"]]
    assert [len(row[field]) for field in MODEL_FIELDS[:3]] == [p, q, seasonal_p]
    assert row["sigma2"] == approx(residual_variance(values, row), rel=1e-7)
    assert row["sigma2"] <= least_for(tuple(values), p, seasonal_p) * (1 + 1e-8)
    if q:
        assert abs(row["ma"][0]) <= 1
        feasible_models = [
            model for model in perturb_model(row, 0.01) if abs(model["ma"][0]) <= 1
        ]
        assert row["sigma2"] <= min(
            residual_variance(values, model) for model in feasible_models
        ) * (1 + 1e-8)
    m, k = len(values) - 75, p + q + seasonal_p + 1
    deviance = m * (math.log(2 * math.pi * row["sigma2"]) + 1)
    assert (row["aic"], row["bic"]) == approx(
        (deviance + 2 * k, deviance + k * math.log(m))
    )


def create_series_df(spark, series_list):
    rows = [
        (meter, len(values), [float(value) for value in values])
        for meter, values in enumerate(series_list)
    ]
    return spark.createDataFrame(
        rows, "meter_id bigint, n_points int, series_kwh array<double>"
    ).coalesce(1)


@pytest.fixture(scope="module")
def series(data_dir):
    return {
        meter: values
        for meter, (_, values) in prepared_series(hourly_sums(data_dir)).items()
    }


@pytest.fixture(scope="module")
def grid(spark, data_dir):
    return collect_rows(training.fit_candidate_grid(spark, data_dir))


@pytest.fixture(scope="module")
def trained(spark, data_dir):
    return {
        row["meter_id"]: row
        for row in collect_rows(training.train_weekly_models(spark, data_dir))
    }


def test_each_candidate_is_optimal_or_reports_failure_reason(grid, series):
    assert collect_sorted_tuples(grid, "meter_id", "candidate_idx") == sorted(
        (meter, i) for meter in series for i in ORDERS
    )
    for row in grid:
        values = series[row["meter_id"]]
        assert row["n_train"] == 7 * len(values) // 10
        train, (p, _, seasonal_p) = (
            values[: row["n_train"]],
            ORDERS[row["candidate_idx"]],
        )
        if len(train) < 99 or least_for(tuple(train), p, seasonal_p) < 1e-12:
            assert row["fit_status"] == "failed" and row["error_text"]
            assert all(
                row[name] is None
                for name in (*MODEL_FIELDS, "aic", "bic", *METRIC_FIELDS)
            )
        else:
            assert (row["fit_status"], row["error_text"]) == ("success", "")
            assert_least_squares(row, train)
            assert select_fields(row, METRIC_FIELDS) == approx(
                brute_force.holdout_metrics(values, row)
            )


def test_training_refits_lowest_aic_candidate_on_full_series(trained, grid, series):
    assert trained.keys() == series.keys()
    for meter, candidates in group_rows(grid).items():
        row, successful_fits = trained[meter], [
            fit for fit in candidates if fit["fit_status"] == "success"
        ]
        assert (row["version_id"], row["n_points"]) == (
            "2025021600",
            len(series[meter]),
        )
        assert row["fit_status"] == ("success" if successful_fits else "failed")
        if successful_fits:
            best_fit = min(
                successful_fits, key=lambda fit: (fit["aic"], fit["candidate_idx"])
            )
            shared_fields = ("candidate_idx", "n_train", *METRIC_FIELDS)
            assert select_fields(row, shared_fields) == approx(
                select_fields(best_fit, shared_fields)
            )
            assert row["model_order"] == brute_force.label(row)
            assert_least_squares(row, series[meter])
        else:
            assert all(
                row[name] is None
                for name in (
                    "candidate_idx",
                    "model_order",
                    *MODEL_FIELDS,
                    "aic",
                    "bic",
                    *METRIC_FIELDS,
                )
            )


def test_only_drifted_meters_are_retrained(spark, data_dir, trained, series):
    old_models = brute_force.select_models(data_dir)
    expected = []
    for drift_result in brute_force.run_drift_tests(hourly_sums(data_dir)):
        if drift_result["drift_detected"]:
            meter = drift_result["meter_id"]
            old_model = (
                old_models.get(meter) if trained[meter]["n_train"] >= 75 else None
            )
            new_mae = trained[meter]["test_mae"]
            old_mae = (
                old_model
                and brute_force.holdout_metrics(series[meter], old_model)["test_mae"]
            )
            expected.append(
                select_fields(drift_result, ("meter_id", "ks_statistic"))
                | select_fields(
                    trained[meter], ("fit_status", "model_order", *MODEL_FIELDS)
                )
                | {
                    "new_test_mae": new_mae,
                    "old_run_id": old_model and old_model["run_id"],
                    "old_test_mae": old_mae,
                }
                | {
                    "improved": (
                        None if None in (new_mae, old_mae) else bool(new_mae < old_mae)
                    )
                }
            )
    assert expected
    assert_same_rows(
        training.retrain_drifted_meters(spark, data_dir), expected, tolerance=1e-5
    )


def test_default_order_converges(spark, data_dir, series):
    rows = collect_rows(training.fit_default_order(spark, data_dir))
    expected_counts = sorted(
        (meter, len(values) - 75)
        for meter, values in series.items()
        if len(values) >= 99
    )
    assert collect_sorted_tuples(rows, "meter_id", "n_residuals") == expected_counts
    for row in rows:
        values = series[row["meter_id"]]
        min_variance = grid_search_min_variance([values], 2, 2)
        if min_variance < 1e-12:
            assert [row[name] for name in ("ar1", "ar2", "sar1", "sar2", "sigma2")] == [
                None
            ] * 4 + [0]
        else:
            assert row["sigma2"] <= min_variance * (1 + 1e-8)
            assert row["sigma2"] == approx(
                residual_variance(values, model_from_flat_row(row)), rel=1e-7
            )


def test_pooled_model_minimises_variance_across_scaled_series(spark, data_dir, series):
    scaled = [
        values / values.mean()
        for values in series.values()
        if len(values) > 75 and values.mean() > 1e-9
    ]
    [row] = collect_rows(training.fit_pooled_fleet_model(spark, data_dir))
    residuals = np.concatenate(
        [
            brute_force.compute_residuals(values, model_from_flat_row(row))[75:]
            for values in scaled
        ]
    )
    assert (row["n_meters"], row["n_residuals"]) == (len(scaled), len(residuals))
    assert row["sigma2"] == approx(np.mean(residuals**2), rel=1e-9)
    assert row["sigma2"] == approx(grid_search_min_variance(scaled, 2, 2), rel=1e-9)


def test_state_space_fits_maximise_full_kalman_likelihood(spark, awkward_dir):
    series = prepared_series(hourly_sums(awkward_dir))
    by_meter = group_rows(training.fit_state_space_likelihood(spark, awkward_dir))
    assert by_meter.keys() == series.keys()
    for meter, rows in by_meter.items():
        fits = sorted(
            (row for row in rows if row["fit_status"] == "success"),
            key=lambda row: row["aic"],
        )
        assert len(rows) == 5 and [row["aic_rank"] for row in fits] == list(
            range(1, len(fits) + 1)
        )
        for row in fits:
            train = series[meter][1][: row["n_train"]]
            log_likelihood, n_hours = brute_force.state_space_likelihood(train, row)
            k = sum(ORDERS[row["candidate_idx"]]) + 1
            assert row["n_residuals"] == n_hours
            assert row["log_likelihood"] == approx(log_likelihood, abs=1e-3)
            assert row["aic"] == approx(2 * k - 2 * row["log_likelihood"])
            assert row["bic"] == approx(
                k * math.log(n_hours) - 2 * row["log_likelihood"]
            )
            perturbed = [
                *perturb_model(row, 0.01),
                *(row | {"sigma2": row["sigma2"] * factor} for factor in (0.98, 1.02)),
            ]
            assert (
                max(
                    brute_force.state_space_likelihood(train, model)[0]
                    for model in perturbed
                )
                < log_likelihood + 0.01
            )


@pytest.mark.parametrize("exact", [False, True])
def test_known_coefficients_are_recovered(spark, exact):
    true_model = {"ar": [0.6, -0.3], "ma": [0.5], "seasonal_ar": [-0.5, -0.3]}
    rng = np.random.default_rng(1)
    series_list = [
        brute_force.extend_series([50] * 75, rng.normal(size=1200), true_model)[-504:]
        for _ in range(60)
    ]
    trained_df = fitting.with_trained_model(create_series_df(spark, series_list), exact)
    rows = collect_rows(
        trained_df.select(
            F.get("candidates", 3).alias("true_order"), "winner.candidate_idx"
        )
    )
    assert mode(row["candidate_idx"] for row in rows) == 4
    for field, coefficients in true_model.items():
        assert np.mean([row["true_order"][field] for row in rows], axis=0) == approx(
            coefficients, abs=0.04
        )


def test_model_selection_is_scale_invariant(spark, sample_dir):
    series_list = [
        values for _, values in prepared_series(hourly_sums(sample_dir)).values()
    ]
    series_list += [values[:110] for values in series_list[:5]]
    trained_df = fitting.with_trained_model(
        create_series_df(
            spark, series_list + [values * 1000 for values in series_list]
        ),
        True,
    )
    best_indices = [
        idx
        for _, idx in collect_sorted_tuples(
            trained_df.select("meter_id", "winner.*"), "meter_id", "candidate_idx"
        )
    ]
    assert (
        best_indices[: len(series_list)] == best_indices[len(series_list) :]
        and len(set(best_indices)) > 2
    )


def test_fit_reaches_variance_infimum_when_coefficients_diverge(spark):
    # The last difference is explained by its lag-25 value when ar1 * sar1 = -1 and sar1 tends to zero.
    values = np.zeros(99)
    values[[73, 97, 98]] = 1
    [row] = collect_rows(fitting.fit_default_order(create_series_df(spark, [values])))
    assert (row["sigma2"], row["ar1"]) == (0, None)


def test_fit_converges_after_joint_sweep_limit(spark, monkeypatch):
    monkeypatch.setattr(estimation, "_JOINT_SWEEPS", 1)
    rng = np.random.default_rng(5)
    hours = np.arange(352)
    series_list = [
        2 + np.sin(hours * 2 * np.pi / period) + rng.normal(0, 0.01, 352)
        for period in (7, 50, 130)
    ]
    for row in collect_rows(
        fitting.fit_default_order(create_series_df(spark, series_list))
    ):
        assert row["sigma2"] <= grid_search_min_variance(
            [series_list[row["meter_id"]]], 2, 2
        ) * (1 + 1e-7)


def test_fit_avoids_local_minima_on_smooth_series(spark):
    rng = np.random.default_rng(4)
    hours = np.arange(352)
    series_list = [
        2 + np.sin(hours * 2 * np.pi / period) + rng.normal(0, 0.01, 352)
        for period in range(5, 200, 5)
    ]
    for row in collect_rows(
        fitting.fit_default_order(create_series_df(spark, series_list))
    ):
        assert row["sigma2"] <= grid_search_min_variance(
            [series_list[row["meter_id"]]], 2, 2
        ) * (1 + 1e-7)


def test_invalid_series_does_not_affect_rest_of_batch(spark):
    valid = np.random.default_rng(2).uniform(0, 2, 300)
    series_list = [
        valid,
        valid * 1e100,
        valid * 1e300,
        [*valid[:90], NAN, *valid],
        [INF, *valid],
        [1.0],
    ]
    by_meter = group_rows(
        fitting.candidate_results(create_series_df(spark, series_list)).filter(
            F.col("candidate_idx") == 5
        )
    )
    assert [by_meter[meter][0]["fit_status"] for meter in range(6)] == [
        "success"
    ] * 2 + ["failed"] * 4
    assert by_meter[1][0]["ar"] == approx(by_meter[0][0]["ar"], abs=1e-6)


def test_solver_error_fails_only_affected_series(spark, monkeypatch):
    def failing_lag_columns(series, *args):
        if 140 in series.value_lengths().to_pylist():
            raise np.linalg.LinAlgError("made up for the test")
        return original_lag_columns(series, *args)

    original_lag_columns = estimation._lag_columns
    monkeypatch.setattr(estimation, "_lag_columns", failing_lag_columns)
    series_list = [
        np.random.default_rng(length).uniform(0, 2, length)
        for length in (300, 200, 250, 400)
    ]
    results_df = fitting.candidate_results(create_series_df(spark, series_list))
    assert set(collect_sorted_tuples(results_df, "meter_id", "fit_status")) == set(
        enumerate(["success", "failed", "success", "success"])
    )


def test_divergent_holdout_forecast_keeps_candidate_with_null_metrics(spark):
    explosive_series = (
        [0.0] * 300
        + [float(200**hour + hour % 7 * 150**hour) for hour in range(52)]
        + [1.0] * 152
    )
    row = collect_rows(
        fitting.candidate_results(create_series_df(spark, [explosive_series]))
    )[0]
    assert row["fit_status"] == "success" and math.isfinite(row["aic"])
    assert select_fields(row, METRIC_FIELDS) == dict.fromkeys(METRIC_FIELDS)
