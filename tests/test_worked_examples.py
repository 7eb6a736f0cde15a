"""Tests on small inputs with hand-calculated expected results."""

from datetime import date

from pytest import approx

from tests.support import (
    INF,
    NAN,
    NOW,
    time_at,
    create_df,
    collect_rows,
    collect_sorted_tuples,
)
from wattloom.operators import counters, requests, scoring, series
from wattloom.sources.catalog import (
    DRIFT_CHECKS,
    FORECASTS,
    GOLD,
    MODEL_RUNS,
    REQUESTS,
    SCORES,
    SILVER,
)


def create_gold_df(spark, *hourly_rows: tuple):
    return create_df(
        spark,
        GOLD,
        [
            (meter, time_at(hour), "blue", "peak", 2, kwh)
            for meter, hour, kwh in hourly_rows
        ],
    )


def create_readings_df(spark, kwh_by_minute: dict):
    return create_df(
        spark,
        SILVER,
        [
            (1, time_at(0, minute), "blue", "peak", 2, kwh)
            for minute, kwh in kwh_by_minute.items()
        ],
    )


def test_scores_last_complete_forecast(spark):
    predictions_by_lead = {
        0: (9.0, 0.0, 9.0),
        1: (1.0, 0.5, 2.0),
        2: (2.0, 1.0, 3.0),
        3: (1.0, None, 2.0),
        4: (INF, 0.0, 9.0),
    }
    last_complete = [
        (1, time_at(-72), time_at(lead - 72), *values, f"lead {lead}")
        for lead, values in predictions_by_lead.items()
    ]
    other_forecasts = [
        (1, time_at(-78), time_at(-71), 50.0),
        (1, time_at(-66), time_at(-60), 50.0),
    ]
    gold = create_gold_df(
        spark,
        (1, -72, 1.0),
        (1, -71, 1.5),
        (1, -71, 0.5),
        (1, -70, 4.0),
        (1, -69, 0.0),
        (1, -68, 3.0),
    )
    [score] = collect_rows(
        scoring.score_last_complete(
            create_df(spark, FORECASTS, last_complete + other_forecasts), gold, NOW
        )
    )
    # Absolute errors are 1, 2 and 1. MAPE excludes the zero actual. Two of three intervals cover the actual value.
    assert [
        score[name] for name in ("mae", "mse", "rmse", "mape", "coverage_80")
    ] == approx([4 / 3, 2, 2**0.5, 50, 200 / 3])
    assert (score["forecast_date"], score["n_points"], score["model_order"]) == (
        time_at(-72),
        3,
        "lead 1",
    )


def test_inactive_meter_is_scored_without_widening_gold_time_range_for_other_meters(
    spark,
):
    forecasts = create_df(
        spark,
        FORECASTS,
        [(1, time_at(-72), time_at(-71), 2.0), (2, time_at(-800), time_at(-799), 3.0)],
    )
    gold = create_gold_df(
        spark, *[(1, hour, 1.0) for hour in range(-900, 5)], (2, -799, 1.0)
    )
    assert collect_sorted_tuples(
        scoring.score_last_complete(forecasts, gold, NOW), "meter_id", "mae"
    ) == [(1, 1.0), (2, 2.0)]
    _, hourly_actuals = scoring.get_scoring_inputs(forecasts, gold, NOW)
    assert collect_sorted_tuples(hourly_actuals, "meter_id", "hour_ts") == [
        *((1, time_at(hour)) for hour in range(-71, 1)),
        (2, time_at(-799)),
    ]


def test_counter_glitch_is_marked_recovered_but_reset_is_not(spark):
    readings = create_readings_df(
        spark, {0: 10.0, 10: 0.0, 20: 11.0, 30: NAN, 40: 2.0, 50: 3.0, 60: 1.0}
    )
    assert collect_sorted_tuples(
        counters.find_counter_decreases(readings),
        "reading_ts",
        "previous_ts",
        "previous_kwh",
        "recovered",
    ) == [
        (time_at(0, 10), time_at(0), 10.0, True),
        (time_at(0, 40), time_at(0, 20), 11.0, False),
        (time_at(1), time_at(0, 50), 3.0, None),
    ]


def test_energy_between_hours(spark):
    readings = create_readings_df(
        spark, {10: 10.0, 50: 12.0, 70: 13.0, 80: None, 110: 14.0, 130: 1.0}
    )
    columns = "n_steps", "n_falls", "within_kwh", "across_kwh", "lost_pct"
    assert collect_sorted_tuples(counters.energy_between_hours(readings), *columns) == [
        (4, 1, 3.0, 1.0, 25.0)
    ]


def score(
    meter: int,
    forecast_hour: int,
    delay_hours: int,
    mae: float | None,
    n_points: int,
    horizon: int = 72,
) -> dict:
    time_fields = {
        "forecast_date": time_at(forecast_hour),
        "evaluation_date": time_at(forecast_hour + delay_hours),
        "horizon_hours": horizon,
    }
    return {
        "meter_id": meter,
        "mae": mae,
        "rmse": mae,
        "n_points": n_points,
        "model_order": "any",
    } | time_fields


def test_weekly_trend_weights_latest_evaluation_of_each_forecast(spark):
    scores = [
        score(1, 0, 72, 9.0, 72),
        score(1, 0, 78, 1.0, 30),
        score(2, -144, 72, 3.0, 10),
        score(1, 24, 72, 5.0, 1),
    ]
    ignored_scores = [score(3, 0, 72, 7.0, 0), score(3, 0, 72, 7.0, 24, horizon=24)]
    trend = scoring.weekly_trend(create_df(spark, SCORES, scores + ignored_scores))
    assert collect_sorted_tuples(
        trend, "week_start", "n_forecasts", "n_meters", "mae", "rmse"
    ) == [
        (date(2025, 2, 10), 2, 2, 1.5, approx(3**0.5)),
        (date(2025, 2, 17), 1, 1, 5.0, 5.0),
    ]


def test_score_is_attributed_to_highest_model_version_as_of_forecast_date(spark):
    version_starts = {
        1: (1, -100),
        2: (3, -50),
        3: (2, -40),
        4: (4, -30),
        5: (4, -10),
        6: (None, -5),
    }
    runs = [
        (run_id, 1, "train", time_at(hour), version)
        for run_id, (version, hour) in version_starts.items()
    ]
    scores = [
        score(1, -101, 72, 9.0, 1),
        score(1, -100, 72, 1.0, 1),
        score(1, -50, 72, 2.0, 3),
        score(1, -20, 72, 6.0, 1),
    ]
    invalidated_scores = [score(1, -6, 72, 4.0, 1), score(1, -6, 78, NAN, 1)]
    checks = [
        (1, time_at(hour), None, None, detected)
        for hour, detected in ((-10, True), (-4, None))
    ]
    tables = (
        (MODEL_RUNS, runs),
        (SCORES, scores + invalidated_scores),
        (DRIFT_CHECKS, checks),
    )
    history = scoring.version_history(*(create_df(spark, *table) for table in tables))
    columns = (
        "registry_version",
        "run_id",
        "n_forecasts",
        "mae",
        "previous_mae",
        "n_checks",
        "n_drifted",
    )
    assert collect_sorted_tuples(history, *columns) == [
        (1, 1, 1, 1.0, None, 0, 0),
        (2, 3, 0, None, 1.0, 0, 0),
        (3, 2, 2, 3.0, None, 0, 0),
        (4, 5, 0, None, 3.0, 2, 1),
    ]


def test_request_audit_uses_forecasts_available_as_of_request_time(spark):
    forecasts = create_df(
        spark,
        FORECASTS,
        [
            (1, time_at(-12), time_at(0), 1.5),
            (1, time_at(-12), time_at(1), 2.0),
            (1, time_at(-6), time_at(1), 4.0),
        ],
    )
    request_params = [
        (-13, 1, "date=2025-02-16"),
        (-12, 1, "date=2025-02-16"),
        (-5, 1, "date=2025-02-16"),
    ]
    request_params += [
        (-5, 1, "date=2025-02-17"),
        (-5, 1, ""),
        (-5, None, "date=2025-02-16"),
    ]
    request_log = [
        (request_id, time_at(hour), meter, "GET", requests.FORECAST_PATH, query)
        for request_id, (hour, meter, query) in enumerate(request_params)
    ]
    responses = requests.audit_forecast_requests(
        create_df(spark, REQUESTS, request_log), forecasts
    )
    assert collect_sorted_tuples(
        responses, "request_id", "answer_code", "n_hours", "total_kwh"
    ) == [
        (0, 404, 0, None),
        (1, 200, 2, 3.5),
        (2, 200, 2, 5.5),
        (3, 404, 0, None),
        (4, 422, 0, None),
        (5, 422, 0, None),
    ]


def test_open_hour_is_included_only_when_requested(spark):
    gold = create_gold_df(spark, (1, -3, 1.0), (1, -1, 2.0), (1, 0, 0.25), (1, 1, 9.0))
    prepared = [
        series.prepare(gold, time_at(0, 5), open_hour=include_open_hour)
        .first()
        .series_kwh
        for include_open_hour in (False, True)
    ]
    assert prepared == [[1.0, 1.5, 2.0], [1.0, 1.5, 2.0, 0.25]]
