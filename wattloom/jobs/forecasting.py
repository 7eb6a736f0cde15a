"""The forecast job and writers for forecasts, scores and drift results."""

import logging
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.functions.clock import HOUR, floor_hour
from wattloom.jobs.together import together
from wattloom.jobs.training import save_run_log
from wattloom.operators import (
    drift,
    fitting,
    forecasting,
    registry,
    run_log,
    scoring,
    series,
    serving,
)
from wattloom.settings import HISTORY_DAYS
from wattloom.sources.catalog import (
    DRIFT_CHECKS,
    FORECASTS,
    GOLD,
    MODEL_RUNS,
    SCORES,
    UNSERVED_METERS,
)
from wattloom.sources.folders import materialize
from wattloom.sources.merges import upsert
from wattloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_WINDOW = timedelta(days=HISTORY_DAYS)
_FORECAST_FACTS = (
    "meter_id",
    "forecast_date",
    "first_hour",
    "n_points",
    "fitted",
    "model_order",
    "projection",
)


@dataclass(frozen=True)
class ForecastRun:
    """Run result. ``meters`` has one row per meter with a series; ``run_status`` explains missing forecasts."""

    meters: DataFrame
    forecasts: DataFrame
    n_by_status: dict[str, int]


@dataclass(frozen=True)
class SavedBatch:
    n_saved: int
    n_rejected: int
    rejected: DataFrame


def run_forecast(
    warehouse: Warehouse,
    run_time: datetime,
    keep_issues: bool = True,
    pooled_fallback: bool = False,
    open_hour: bool = False,
) -> ForecastRun:
    """Run the six-hourly job: score the last complete forecast, test for drift, forecast and log the run.

    Scores and drift results are saved for every meter, whether or not it can be forecast. With
    ``pooled_fallback``, every meter is forecast regardless of series length, using the pooled model
    if it has none of its own. With ``open_hour``, series include the current, incomplete hour.
    """
    spark = warehouse.spark
    run_hour = floor_hour(run_time)

    def forecast_and_test_drift() -> tuple[DataFrame, DataFrame]:
        gold = warehouse.table(GOLD).read(
            run_hour - 2 * _WINDOW, run_hour + open_hour * HOUR
        )
        samples = series.with_statistics(
            drift.samples(gold, run_hour, open_hour=open_hour)
        )
        meter_forecasts = _compute_forecasts(
            warehouse,
            samples,
            pooled_fallback,
            ("mean_kwh", "std_sample", *drift.SAMPLE_COLUMNS),
        )
        return meter_forecasts, materialize(
            drift.run_exact_ks_tests(meter_forecasts), "drift"
        )

    # Save scores before the new forecasts, which may overwrite the rows being scored.
    scores, (meter_forecasts, drift_results) = together(
        spark, lambda: update_scores(warehouse, run_hour), forecast_and_test_drift
    )
    meters = (
        meter_forecasts.drop(*drift.SAMPLE_COLUMNS)
        .join(drift_results.select("meter_id", *drift.TEST_COLUMNS), "meter_id")
        .join(
            scores.select("meter_id", F.struct("*").alias("score")), "meter_id", "left"
        )
        .withColumns(
            {
                "run_id": registry.run_id_for(registry.FORECAST, run_hour),
                "started_at": F.lit(run_hour),
            }
        )
    )
    forecasts = _to_forecast_rows(meter_forecasts)
    *_, n_by_status = together(
        spark,
        lambda: save_forecasts(warehouse, forecasts, keep_issues),
        lambda: save_drift_checks(warehouse, drift_results),
        lambda: save_run_log(warehouse, run_log.forecast_entries(meters)),
        lambda: _report_statuses(warehouse, meter_forecasts),
    )
    return ForecastRun(meters, forecasts, n_by_status)


def issue_forecasts(
    warehouse: Warehouse, run_time: datetime, pooled_fallback: bool = False
) -> ForecastRun:
    """Generate and save forecasts without scoring or testing for drift."""
    run_hour = floor_hour(run_time)
    meter_series = series.prepare(
        warehouse.table(GOLD).read(run_hour - _WINDOW, run_hour), run_hour
    )
    meter_forecasts = _compute_forecasts(warehouse, meter_series, pooled_fallback)
    forecasts = _to_forecast_rows(meter_forecasts)
    _, n_by_status = together(
        warehouse.spark,
        lambda: save_forecasts(warehouse, forecasts),
        lambda: _report_statuses(warehouse, meter_forecasts),
    )
    return ForecastRun(meter_forecasts, forecasts, n_by_status)


def backfill_drift(warehouse: Warehouse, run_times: list[datetime]) -> int:
    """Backfill drift results for missed runs, as of each run time. Returns the number of results saved."""
    gold = warehouse.table(GOLD).read(
        floor_hour(min(run_times)) - 2 * _WINDOW, max(run_times)
    )
    drift_results = drift.run_exact_ks_tests(
        drift.build_samples_for_runs(gold, run_times)
    )
    return save_drift_checks(warehouse, materialize(drift_results, "drift"))


def update_scores(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Score each meter's last complete forecast, regardless of age, and save the scores."""
    forecasts = warehouse.table(FORECASTS).read(missing_ok=True)
    gold = warehouse.table(GOLD).read(until=floor_hour(run_time) + HOUR)
    scores = materialize(
        scoring.score_last_complete(forecasts, gold, run_time), "scores"
    )
    save_scores(warehouse, scores)
    return scores


def _compute_forecasts(
    warehouse: Warehouse,
    meter_series: DataFrame,
    pooled_fallback: bool,
    carried: tuple[str, ...] = (),
) -> DataFrame:
    """Forecast each series once and materialize the result for reuse by all outputs of the run."""
    models = registry.get_usable_models(
        warehouse.table(MODEL_RUNS).read(missing_ok=True)
    )
    if pooled_fallback:
        meter_forecasts = forecasting.with_fallback(
            fitting.with_pooled_model(meter_series).join(models, "meter_id", "left")
        )
    else:
        meter_forecasts = forecasting.with_projection(
            meter_series.join(models, "meter_id", "left")
        )
    result_columns = (
        forecasting.run_status().alias("run_status"),
        forecasting.mean_prediction().alias("mean_forecast"),
        F.col("run_id").alias("model_run_id"),
        "model_source",
    )
    return materialize(
        meter_forecasts.select(*_FORECAST_FACTS, *result_columns, *carried), "forecast"
    )


def _to_forecast_rows(meter_forecasts: DataFrame) -> DataFrame:
    return forecasting.forecast_hours(meter_forecasts).select(*FORECASTS.columns)


def _report_statuses(
    warehouse: Warehouse, meter_forecasts: DataFrame
) -> dict[str, int]:
    """Save the meters that got no forecast in this run, and return meter counts by status."""
    warehouse.table(UNSERVED_METERS).overwrite(
        meter_forecasts.filter(F.col("run_status") != "ok")
    )
    n_by_status = dict(meter_forecasts.groupBy("run_status").count().collect())
    for status in sorted(n_by_status.keys() - {"ok"}):
        log.warning(
            "%d meters got no forecast (%s); see %s",
            n_by_status[status],
            status,
            UNSERVED_METERS.name,
        )
    return n_by_status


def save_forecasts(
    warehouse: Warehouse, forecasts: DataFrame, keep_issues: bool = True
) -> int:
    """Upsert forecast rows, superseding earlier forecasts for the same meters and hours.

    Readers use the latest forecast issued for each hour, so older ones can be retained and scored over
    their full horizon later. If ``keep_issues`` is false, their rows for the same hours are deleted.
    """
    return upsert(
        warehouse.table(FORECASTS),
        forecasts,
        on=FORECASTS.key if keep_issues else ["meter_id", "hour_ts"],
    )


def save_batch(
    warehouse: Warehouse, batch: DataFrame, run_time: datetime
) -> SavedBatch:
    """Upsert external predictions by meter and hour. Rows without a prediction are rejected."""
    forecasts = materialize(serving.to_forecast_rows(batch, run_time), "batch")
    rejected = forecasts.filter(F.isnull("predicted_kwh"))
    n_saved, n_rejected = together(
        warehouse.spark,
        lambda: save_forecasts(
            warehouse, forecasts.filter(F.isnotnull("predicted_kwh")), keep_issues=False
        ),
        rejected.count,
    )
    if n_rejected:
        log.warning(
            "%d forecast rows were rejected for lack of a prediction", n_rejected
        )
    return SavedBatch(n_saved, n_rejected, rejected)


def save_scores(warehouse: Warehouse, scores: DataFrame) -> int:
    """Upsert scores, replacing all earlier ones for the same forecast and horizon. NaN is stored as null."""
    cleaned_scores = scores.replace(
        float("nan"), None, ["mae", "mse", "rmse", "mape", "coverage_80"]
    )
    return upsert(
        warehouse.table(SCORES),
        cleaned_scores,
        on=["meter_id", "forecast_date", "horizon_hours"],
    )


def save_drift_checks(warehouse: Warehouse, drift_results: DataFrame) -> int:
    """Upsert drift test results by meter and run."""
    return upsert(warehouse.table(DRIFT_CHECKS), drift.to_drift_checks(drift_results))
