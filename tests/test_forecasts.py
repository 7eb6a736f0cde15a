"""Test forecasts against a reference that applies the model equation recursively, hour by hour."""

import shutil

import numpy as np

from tests import brute_force
from tests.brute_force import select_models, hourly_sums, prepared_series
from tests.support import (
    NOW,
    assert_same_rows,
    time_at,
    group_rows,
    collect_rows,
    run_sql,
    collect_sorted_tuples,
    write_parquet,
)
from wattloom.plans import forecasts, gold_sql, registry_sql, scores_sql, training
from wattloom.sources.catalog import GOLD, MODEL_RUNS


def test_stored_model_forecasts_match_reference(spark, data_dir):
    expected = brute_force.forecasts(
        prepared_series(hourly_sums(data_dir)), select_models(data_dir)
    )
    assert expected
    assert_same_rows(forecasts.forecast_stored_model(spark, data_dir), expected)


def test_pooled_fallback_applies_only_to_meters_without_model(
    spark, awkward_dir, tmp_path
):
    shutil.copy(f"{awkward_dir}/hourly_energy.parquet", tmp_path)
    runs = run_sql(awkward_dir, "FROM model_runs WHERE meter_id > 7")
    write_parquet(tmp_path / "model_runs.parquet", MODEL_RUNS, runs)
    stored_models = {
        meter: model for meter, model in select_models(awkward_dir).items() if meter > 7
    }

    series = prepared_series(hourly_sums(awkward_dir))
    [fit] = collect_rows(training.fit_pooled_fleet_model(spark, awkward_dir))
    coefficients = {
        "ar": [fit["ar1"], fit["ar2"]],
        "ma": [],
        "seasonal_ar": [fit["sar1"], fit["sar2"]],
    }
    pooled_models = {
        meter: coefficients | {"sigma2": fit["sigma2"] * values.mean() ** 2}
        for meter, (_, values) in series.items()
    }

    def pad_series(values: np.ndarray) -> np.ndarray:
        first_day = [*values, *[values.mean()] * 24][:24]
        return np.array([*first_day * 4, *values][-max(75, len(values)) :])

    expected = brute_force.forecasts(
        {
            meter: (end, pad_series(meter_values))
            for meter, (end, meter_values) in series.items()
        },
        pooled_models | stored_models,
    )
    expected = [
        (
            row
            if row["meter_id"] in stored_models
            else row | {"model_order": f"pooled {row['model_order']}"}
        )
        for row in expected
    ]
    assert (
        len(expected)
        == 72 * len(series)
        > len(brute_force.forecasts(series, pooled_models))
    )
    actual = collect_rows(forecasts.forecast_with_pooled_fallback(spark, tmp_path))
    assert all(
        (row.pop("model_source") == "pooled") == (row["meter_id"] not in stored_models)
        for row in actual
    )
    assert_same_rows(actual, expected)


def test_fallback_forecasts_with_insufficient_history_for_pooled_model(spark, tmp_path):
    write_parquet(
        tmp_path / "hourly_energy.parquet",
        GOLD,
        [(1, time_at(-1), "blue", "peak", 2, 2.0)],
    )
    write_parquet(tmp_path / "model_runs.parquet", MODEL_RUNS, [])
    assert (
        collect_sorted_tuples(
            forecasts.forecast_with_pooled_fallback(spark, tmp_path), "predicted_kwh"
        )
        == [(2.0,)] * 72
    )


def test_holdout_forecast_uses_only_training_data(spark, data_dir):
    models, expected = select_models(data_dir), []
    for meter, (_, values) in prepared_series(hourly_sums(data_dir)).items():
        n_train = 7 * len(values) // 10
        if meter in models and n_train >= 75:
            sizes = {"n_train": n_train, "n_test": len(values) - n_train}
            metrics = brute_force.holdout_metrics(values, models[meter])
            expected.append(
                {"meter_id": meter, "run_id": models[meter]["run_id"]} | sizes | metrics
            )
    assert_same_rows(forecasts.holdout_stored_model(spark, data_dir), expected)


def test_backtest_matches_individual_point_in_time_runs(spark, data_dir):
    hourly_kwh, expected = hourly_sums(data_dir), []
    for origin in (time_at(hours) for hours in range(-168, -71, 6)):
        models = select_models(data_dir, known_by=origin)
        for meter, rows in group_rows(
            brute_force.forecasts(prepared_series(hourly_kwh, origin), models)
        ).items():
            matched = [
                (row, hourly_kwh[meter][row["hour_ts"]])
                for row in rows
                if origin < row["hour_ts"] in hourly_kwh[meter]
            ]
            if matched:
                errors = np.array([kwh - row["predicted_kwh"] for row, kwh in matched])
                covered = [
                    row["lower_kwh"] <= kwh <= row["upper_kwh"] for row, kwh in matched
                ]
                expected.append(
                    {
                        "meter_id": meter,
                        "forecast_date": origin,
                        "run_id": models[meter]["run_id"],
                        "n_points": len(matched),
                        "mae": np.abs(errors).mean(),
                        "rmse": np.sqrt(np.mean(errors**2)),
                        "coverage_80": 100 * np.mean(covered),
                    }
                )
    assert_same_rows(forecasts.backtest_rolling_origin(spark, data_dir), expected)


def test_end_to_end_pipeline_forecasts_from_updated_gold_table(spark, data_dir):
    series = prepared_series(
        hourly_sums(data_dir, gold_sql.CATCH_UP_MESSAGES_TO_GOLD), time_at(120)
    )
    expected = brute_force.forecasts(series, select_models(data_dir), time_at(120))
    assert_same_rows(forecasts.catch_up_and_forecast(spark, data_dir), expected)


def expected_forecast_rows(data_dir) -> list[dict]:
    series = prepared_series(hourly_sums(data_dir))
    models = select_models(data_dir)
    predictions_by_meter = group_rows(brute_force.forecasts(series, models))
    scores = {
        row["meter_id"]: row
        for row in run_sql(data_dir, scores_sql.SCORE_PREVIOUS_FORECAST)
    }
    rows = []
    for drift_result in brute_force.run_drift_tests(hourly_sums(data_dir)):
        meter = drift_result["meter_id"]
        values, predictions = series[meter][1], predictions_by_meter[meter]
        rows.append(
            {
                name: drift_result[name]
                for name in ("meter_id", "ks_statistic", "ks_pvalue", "drift_detected")
            }
            | {
                name: scores.get(meter, {}).get(name)
                for name in ("mae", "rmse", "mape", "coverage_80")
            }
            | {
                "run_status": (
                    "ok"
                    if predictions
                    else "too_short" if meter in models else "no_model"
                ),
                "run_id": models.get(meter, {}).get("run_id"),
                "n_points": len(values),
                "mean_consumption": values.mean(),
                "std_consumption": values.std(ddof=1) if len(values) > 1 else None,
                "first_hour": predictions[0]["hour_ts"] if predictions else None,
                "mean_forecast": (
                    np.mean([row["predicted_kwh"] for row in predictions])
                    if predictions
                    else None
                ),
            }
        )
    return rows


def test_six_hourly_run_reports_scores_drift_and_forecast(spark, data_dir):
    assert_same_rows(
        forecasts.forecast_six_hourly_run(spark, data_dir),
        expected_forecast_rows(data_dir),
    )


def test_run_log_matches_run_results(spark, awkward_dir):
    entries_by_meter = group_rows(forecasts.forecast_run_log(spark, awkward_dir))
    lookups = run_sql(awkward_dir, registry_sql.LATEST_MODEL_LOOKUP)
    model_sources = {
        row["meter_id"]: row["model_source"]
        for row in lookups
        if row["run_id"] is not None
    }
    for run in expected_forecast_rows(awkward_dir):
        entries = entries_by_meter.pop(run["meter_id"])
        params = {
            row["entry_key"]: row["param_text"]
            for row in entries
            if row["entry_kind"] != "metric"
        }
        metrics = {
            row["entry_key"]: row["metric_value"]
            for row in entries
            if row["entry_kind"] == "metric"
        }
        assert len(entries) == len(params) + len(metrics)
        assert (
            params.items()
            >= {"phase": "forecast", "run_name": "forecast_20250216_000000"}.items()
        )
        assert (params["run_status"], params["n_points"]) == (
            run["run_status"],
            str(run["n_points"]),
        )
        assert params.get("model_source") == model_sources.get(run["meter_id"])
        assert ("performance_last72h_mape_pct" in metrics) == (run["mape"] is not None)
        names = (
            "mean_consumption",
            "std_consumption",
            "mean_forecast",
            "ks_pvalue",
            "drift_detected",
        )
        assert_same_rows(
            [{name: metrics.get(name) for name in names}],
            [{name: run[name] for name in names}],
        )
    assert not entries_by_meter


def test_newly_trained_models_beat_seasonal_naive_out_of_sample(spark, sample_dir):
    hourly_kwh = hourly_sums(sample_dir)
    origin = time_at(-96)
    naive = collect_rows(forecasts.forecast_seasonal_naive(spark, sample_dir, origin))
    naive = {(row["meter_id"], row["hour_ts"]): row["predicted_kwh"] for row in naive}
    model_errors, naive_errors, covered = [], [], []
    for row in collect_rows(forecasts.train_and_forecast(spark, sample_dir, origin)):
        actual = hourly_kwh[row["meter_id"]].get(row["hour_ts"])
        if actual is not None:
            assert origin <= row["hour_ts"] < NOW
            model_errors.append(abs(actual - row["predicted_kwh"]))
            naive_errors.append(abs(actual - naive[row["meter_id"], row["hour_ts"]]))
            covered.append(row["lower_kwh"] <= actual <= row["upper_kwh"])
    assert len(covered) > 1000
    assert np.mean(model_errors) < np.mean(naive_errors)
    assert 0.7 < np.mean(covered) < 0.95
