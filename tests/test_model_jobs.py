"""Tests that the training, forecasting and publishing jobs are idempotent."""

import json
from operator import itemgetter
from pathlib import Path

import pytest

from tests import brute_force
from tests.support import (
    NAN,
    NOW,
    assert_same_rows,
    time_at,
    list_files,
    create_df,
    group_rows,
    collect_rows,
    run_sql,
    create_snapshot_warehouse,
    collect_sorted_tuples,
)
from wattloom.jobs import forecasting, publishing, training
from wattloom.operators import registry, serving
from wattloom.plans import scores_sql
from wattloom.sources.catalog import (
    DAILY_FORECAST_RESPONSES,
    DRIFT_CHECKS,
    FORECAST_BATCH,
    FORECASTS,
    GOLD,
    MODEL_ARCHIVE,
    MODEL_RUNS,
    RUN_LOG,
    SCORES,
    UNSERVED_METERS,
)
from wattloom.sources.snapshot import read_snapshot


def stop(*_):
    raise InterruptedError


def load_models_by_meter(warehouse) -> dict[int, dict]:
    models = collect_rows(
        registry.get_usable_models(warehouse.table(MODEL_RUNS).read())
    )
    return {
        model["meter_id"]: model["fitted"] | {"run_id": model["run_id"]}
        for model in models
    }


def collect_trained_models(result: training.Training) -> dict[int, dict]:
    return {
        run["meter_id"]: run["fitted"] | {"run_id": run["run_id"]}
        for run in collect_rows(result.runs)
        if run["fitted"]
    }


def read_strict_json_lines(directory: str, pattern: str) -> list[dict]:
    lines = [
        line
        for path in Path(directory).glob(pattern)
        for line in path.read_text().splitlines()
    ]
    return [json.loads(line, parse_constant=pytest.fail) for line in lines]


def test_training_retry_registers_archives_and_logs_each_model_once(
    stocked, awkward_dir, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(training, "Training", stop)
        training.train(stocked, NOW)
    result = training.train(stocked, time_at(0, 20))
    models = collect_trained_models(result)
    series = brute_force.prepared_series(brute_force.hourly_sums(awkward_dir))
    assert 0 < result.n_without_model == len(series) - len(models)
    assert (
        load_models_by_meter(stocked) == brute_force.select_models(awkward_dir) | models
    )

    previous_runs = group_rows(
        run_sql(awkward_dir, "FROM model_runs WHERE registry_version IS NOT NULL")
    )
    versions = {
        meter: max((run["registry_version"] for run in previous_runs[meter]), default=0)
        + 1
        for meter in models
    }
    runs = stocked.table(MODEL_RUNS).read(since=NOW)
    assert collect_sorted_tuples(runs, "meter_id", "registry_version") == [
        (meter, versions.get(meter)) for meter in sorted(series)
    ]

    archived = read_strict_json_lines(
        stocked.path(MODEL_ARCHIVE), "files/*/version_id=2025021600/*.json"
    )
    assert sorted(entry["meter_id"] for entry in archived) == sorted(models)
    for entry in archived:
        assert entry["model"] | {"run_id": entry["run_id"]} == models[entry["meter_id"]]
        assert entry["metadata"]["model_order"] == brute_force.label(entry["model"])

    logs_by_meter = group_rows(stocked.table(RUN_LOG).read())
    for meter, (_, values) in series.items():
        entries = {
            entry["entry_key"]: entry["param_text"] or entry["metric_value"]
            for entry in logs_by_meter[meter]
        }
        assert len(entries) == len(logs_by_meter[meter])
        assert (
            entries["mean_consumption"],
            entries["std_consumption"],
        ) == pytest.approx((values.mean(), values.std()))
        for candidate_id in brute_force.ORDERS:
            assert (entries[f"candidate_{candidate_id}_status"] == "failed") == (
                f"candidate_{candidate_id}_error" in entries
            )


def test_training_backfill_keeps_latest_model_active(spark, tmp_path, awkward_dir):
    warehouse = create_snapshot_warehouse(spark, tmp_path, awkward_dir, [GOLD])
    for hours in (-168, 0, -168, -336):
        training.train(warehouse, time_at(hours))
    runs = warehouse.table(MODEL_RUNS).read().filter("meter_id = 1")
    assert collect_sorted_tuples(runs, "started_at", "registry_version") == [
        (time_at(-336), None),
        (time_at(-168), 1),
        (NOW, 2),
    ]
    assert collect_sorted_tuples(
        registry.choose_models(runs), "started_at", "model_source"
    ) == [(NOW, "registry")]


def test_retraining_updates_only_drifted_meters(stocked, awkward_dir):
    models = collect_trained_models(training.retrain_drifted(stocked, NOW))
    drift_results = brute_force.run_drift_tests(brute_force.hourly_sums(awkward_dir))
    assert models and models.keys() <= {
        result["meter_id"] for result in drift_results if result["drift_detected"]
    }
    assert (
        load_models_by_meter(stocked) == brute_force.select_models(awkward_dir) | models
    )


def test_export_is_idempotent_and_skipped_without_location(
    spark, awkward_dir, tmp_path
):
    runs = read_snapshot(spark, awkward_dir, MODEL_RUNS)
    assert training.export_models(runs, "") is None
    training.export_models(runs, str(tmp_path))
    files = list_files(tmp_path)
    training.export_models(runs, str(tmp_path))
    assert files and list_files(tmp_path) == files


def test_forecast_retry_does_not_duplicate_rows(stocked, awkward_dir, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(forecasting, "save_drift_checks", stop)
        forecasting.run_forecast(stocked, NOW)
    run = forecasting.run_forecast(stocked, NOW)

    series = brute_force.prepared_series(brute_force.hourly_sums(awkward_dir))
    expected_forecasts = brute_force.forecasts(
        series, brute_force.select_models(awkward_dir)
    )
    assert (run.n_by_status["ok"], sum(run.n_by_status.values())) == (
        len(expected_forecasts) / 72,
        len(series),
    )
    expected_by_key = {
        itemgetter(*FORECASTS.key)(row): row
        for row in run_sql(awkward_dir, "FROM forecast_history") + expected_forecasts
    }
    assert_same_rows(stocked.table(FORECASTS).read(), list(expected_by_key.values()))
    unserved = {
        row["meter_id"] for row in collect_rows(stocked.table(UNSERVED_METERS).read())
    }
    assert unserved == series.keys() - {row["meter_id"] for row in expected_forecasts}
    assert_same_rows(
        stocked.table(SCORES).read(),
        run_sql(awkward_dir, scores_sql.UPSERT_FORECAST_SCORES),
    )
    checks = collect_sorted_tuples(
        stocked.table(DRIFT_CHECKS).read(since=NOW), "meter_id", "reference_period"
    )
    assert [meter for meter, period in checks if period == "21d-glissement"] == sorted(
        series
    )
    entries = collect_sorted_tuples(
        stocked.table(RUN_LOG).read(), "meter_id", "entry_key"
    )
    assert len(entries) == len(set(entries))


def test_forecast_run_can_overwrite_previous_forecasts_and_still_scores_stale_ones(
    stocked, awkward_dir
):
    run = forecasting.run_forecast(stocked, NOW, keep_issues=False)
    new_keys = set(collect_sorted_tuples(run.forecasts, "meter_id", "hour_ts"))
    existing_rows = run_sql(awkward_dir, "FROM forecast_history")
    retained_rows = [
        row
        for row in existing_rows
        if (row["meter_id"], row["hour_ts"]) not in new_keys
    ]
    assert len(retained_rows) < len(existing_rows)
    assert_same_rows(
        stocked.table(FORECASTS).read(), retained_rows + collect_rows(run.forecasts)
    )

    expected_scores = run_sql(awkward_dir, scores_sql.SCORE_PREVIOUS_FORECAST)
    assert any(score["forecast_date"] <= time_at(-600) for score in expected_scores)
    assert_same_rows(stocked.table(SCORES).read().dropna(subset="mse"), expected_scores)


def test_first_run_creates_tables_and_reports_meters_without_model(
    spark, tmp_path, awkward_dir, caplog
):
    warehouse = create_snapshot_warehouse(spark, tmp_path, awkward_dir, [GOLD])
    n_meters = len(brute_force.prepared_series(brute_force.hourly_sums(awkward_dir)))
    assert forecasting.run_forecast(warehouse, NOW).n_by_status == {
        "no_model": n_meters
    }
    assert f"{n_meters} meters got no forecast" in caplog.text
    assert [
        warehouse.table(spec).read().count()
        for spec in (FORECASTS, SCORES, DRIFT_CHECKS)
    ] == [0, 0, n_meters]


def test_save_batch_rejects_hours_whose_latest_prediction_is_null(spark, warehouse):
    table = warehouse.table(FORECASTS)
    assert (
        forecasting.save_batch(
            warehouse, create_df(spark, FORECAST_BATCH, []), NOW
        ).n_saved
        == 0
    )
    assert table.exists() and not Path(table.path, "files").exists()

    table.overwrite(
        create_df(
            spark, FORECASTS, [(1, time_at(-12), time_at(hour), 9.0) for hour in (1, 2)]
        )
    )
    batch = create_df(
        spark,
        FORECAST_BATCH,
        [(1, 1, time_at(1), 1.0), (2, 1, time_at(1), None), (3, 1, time_at(2), 2.0)],
    )
    for _ in range(2):
        result = forecasting.save_batch(warehouse, batch, NOW)
        assert (
            result.n_saved,
            result.n_rejected,
            collect_sorted_tuples(result.rejected, "hour_ts"),
        ) == (1, 1, [(time_at(1),)])
        assert collect_sorted_tuples(
            table.read(), "forecast_date", "predicted_kwh"
        ) == [(time_at(-12), 9.0), (NOW, 2.0)]


def test_responses_are_strict_json_and_are_read_and_republished_by_day(
    spark, warehouse
):
    def publish(rows: list[tuple], first_day=None) -> None:
        warehouse.table(FORECASTS).overwrite(create_df(spark, FORECASTS, rows))
        publishing.publish_daily_forecasts(warehouse, first_day)

    def read_predictions(hour: int) -> list[tuple]:
        responses = collect_rows(
            publishing.read_daily_forecasts(warehouse, time_at(hour).date())
        )
        return [
            tuple(prediction.values())
            for response in responses
            for prediction in response["predictions"]
        ]

    publish(
        [
            (1, time_at(-6), time_at(1), 2.0, NAN, None),
            (1, time_at(-6), time_at(0), 1.5, 1.0, 2.0),
            (1, time_at(-6), time_at(24), 3.0),
        ]
    )
    [document] = read_strict_json_lines(
        warehouse.path(DAILY_FORECAST_RESPONSES), "files/*/day=20250216/*.json"
    )
    assert list(document["predictions"][1].values()) == [
        "2025-02-16T01:00:00.000Z",
        2.0,
        None,
        None,
    ]

    publish([(1, time_at(0), time_at(24), 4.0)], first_day=time_at(24).date())
    assert read_predictions(0) == [
        (time_at(0), 1.5, 1.0, 2.0),
        (time_at(1), 2.0, None, None),
    ]
    assert read_predictions(24) == [(time_at(24), 4.0, None, None)]
    assert read_predictions(48) == []


def test_missing_day_argument_raises(spark, warehouse):
    with pytest.raises(ValueError, match="required"):
        publishing.read_daily_forecasts(warehouse, None)
    with pytest.raises(ValueError, match="required"):
        serving.view_table(create_df(spark, FORECASTS, []), None)
