"""Training jobs, the model archive and the training log."""

import logging
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.functions.clock import HOUR, floor_hour
from wattloom.jobs.together import together
from wattloom.operators import drift, fitting, forecasting, registry, run_log, series
from wattloom.settings import HISTORY_DAYS
from wattloom.sources.catalog import GOLD, MODEL_ARCHIVE, MODEL_RUNS, RUN_LOG
from wattloom.sources.folders import materialize
from wattloom.sources.merges import upsert
from wattloom.sources.table import Table
from wattloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_SERIES_FACTS = (
    "meter_id",
    "forecast_date",
    "n_points",
    "n_train",
    "mean_kwh",
    "std_population",
)
_MODEL_FACTS = ("candidates", "winner", "fitted", "aic", "bic")


@dataclass(frozen=True)
class Training:
    """Training result with one run per trained meter. ``fitted`` is null if every candidate failed."""

    runs: DataFrame
    n_without_model: int


def train(
    warehouse: Warehouse,
    run_time: datetime,
    exact: bool = False,
    open_hour: bool = False,
) -> Training:
    """Run the weekly job: evaluate candidate models for each meter, then refit and register the best.

    ``exact`` fits by state-space maximum likelihood instead of least squares. With ``open_hour``,
    series include the current, incomplete hour.
    """
    meter_series = series.prepare(
        _read_recent_gold(warehouse, run_time, HISTORY_DAYS),
        run_time,
        open_hour=open_hour,
    )
    return _train_and_register(warehouse, meter_series, run_time, exact)


def retrain_drifted(
    warehouse: Warehouse,
    run_time: datetime,
    exact: bool = False,
    open_hour: bool = False,
) -> Training:
    """Retrain only the meters whose consumption drifted.

    Their runs also include ``ks_statistic`` and the previous model's ``old_run_id`` and
    ``old_test_mae``, evaluated on the same holdout period as the new model.
    """
    samples = drift.samples(
        _read_recent_gold(warehouse, run_time, 2 * HISTORY_DAYS),
        run_time,
        open_hour=open_hour,
    )
    samples = materialize(
        samples.select(*drift.TEST_KEY, "n_points", *drift.SAMPLE_COLUMNS), "samples"
    )
    detections = (
        drift.run_exact_ks_tests(samples)
        .filter("drift_detected")
        .select("meter_id", "ks_statistic")
    )
    drifted = samples.drop("reference_kwh").join(detections, "meter_id")
    previous_runs = _read_previous_runs(warehouse, run_time)
    baseline_scores = forecasting.with_holdout_scores(
        drifted.join(registry.get_usable_models(previous_runs), "meter_id", "left")
    )
    baseline_columns = {
        "old_run_id": F.when(forecasting.has_enough_training_hours(), F.col("run_id")),
        "old_test_mae": F.col("test_mae"),
    }
    meter_series = baseline_scores.withColumns(baseline_columns).select(
        *drifted.columns, *baseline_columns
    )
    return _train_and_register(
        warehouse,
        meter_series,
        run_time,
        exact,
        carried=("ks_statistic", *baseline_columns),
    )


def _read_recent_gold(warehouse: Warehouse, run_time: datetime, days: int) -> DataFrame:
    return warehouse.table(GOLD).read(
        floor_hour(run_time) - timedelta(days=days), floor_hour(run_time) + HOUR
    )


def _read_previous_runs(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Read the tracked runs, excluding any written by an earlier attempt of the current run."""
    runs = warehouse.table(MODEL_RUNS).read(missing_ok=True)
    return runs.filter(F.col("run_id") != registry.run_id_for(registry.TRAIN, run_time))


def _train_and_register(
    warehouse: Warehouse,
    meter_series: DataFrame,
    run_time: datetime,
    exact: bool,
    carried: tuple[str, ...] = (),
) -> Training:
    trained_models = fitting.with_trained_model(
        series.with_statistics(meter_series), exact
    ).select(
        registry.run_id_for(registry.TRAIN, run_time).alias("run_id"),
        *_SERIES_FACTS,
        *_MODEL_FACTS,
        *carried
    )
    existing_runs = warehouse.table(MODEL_RUNS).read(missing_ok=True)
    runs = materialize(
        registry.to_registered_runs(trained_models, existing_runs, run_time), "training"
    )
    *_, n_without_model = together(
        warehouse.spark,
        lambda: upsert(warehouse.table(MODEL_RUNS), runs),
        lambda: export_models(runs, warehouse.path(MODEL_ARCHIVE)),
        lambda: save_run_log(warehouse, run_log.training_entries(runs)),
        runs.filter(F.isnull("fitted")).count,
    )
    if n_without_model:
        log.warning(
            "%d meters got no model; the run log has each candidate's error",
            n_without_model,
        )
    return Training(runs, n_without_model)


def export_models(runs: DataFrame, archive_path: str | None) -> Table | None:
    """Export models and metadata as JSON, partitioned by version ID, and return the archive table.

    Existing entries are skipped. Nothing is exported if ``archive_path`` is not set.
    """
    if not archive_path:
        log.warning("no archive location is set: models are not exported")
        return None
    archive = Table(runs.sparkSession, archive_path, MODEL_ARCHIVE)
    entries = registry.build_archive_entries(runs)
    if archive.exists():
        entries = entries.subtract(archive.read_periods(archive.periods_of(entries)))
    upsert(archive, materialize(entries, "archive"))
    return archive


def save_run_log(warehouse: Warehouse, entries: DataFrame) -> int:
    """Upsert log entries, replacing any existing entries for the same runs."""
    return upsert(
        warehouse.table(RUN_LOG), entries, on=["meter_id", "run_id", "started_at"]
    )
