"""Queries that detect drift in consumption."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from wattloom.functions.clock import scheduled_run_times
from wattloom.jobs.forecasting import save_drift_checks
from wattloom.operators import drift
from wattloom.plans import GOLD_END
from wattloom.settings import FORECAST_INTERVAL, HISTORY_DAYS
from wattloom.sources.catalog import DRIFT_CHECKS
from wattloom.sources.folders import materialize
from wattloom.sources.snapshot import read_snapshot, read_recent_gold
from wattloom.sources.warehouse import Warehouse


def _read_drift_windows(
    spark: SparkSession, data_dir: str, run_time: datetime, earlier_days: int = 0
) -> DataFrame:
    return read_recent_gold(spark, data_dir, run_time, 2 * HISTORY_DAYS + earlier_days)


def _run_current_tests(
    spark: SparkSession, data_dir: str, run_time: datetime
) -> DataFrame:
    return drift.run_exact_ks_tests(
        drift.samples(_read_drift_windows(spark, data_dir, run_time), run_time)
    )


def drift_test(
    spark: SparkSession, data_dir: str, run_time: datetime = GOLD_END
) -> DataFrame:
    """Run an exact Kolmogorov-Smirnov test per meter: the last 21 days (preprocessed) vs. the prior 21 (raw)."""
    return _run_current_tests(spark, data_dir, run_time).select(
        "meter_id", *drift.TEST_COLUMNS
    )


def drift_test_both_prepared(
    spark: SparkSession, data_dir: str, run_time: datetime = GOLD_END
) -> DataFrame:
    """Test for drift with both windows preprocessed, so imputation and capping are not mistaken for drift."""
    results = drift.run_asymptotic_ks_tests(
        drift.build_prepared_samples(
            _read_drift_windows(spark, data_dir, run_time), run_time
        )
    )
    return results.select(
        "meter_id",
        "n_current",
        "n_reference",
        "ks_statistic",
        "limit_pvalue",
        "drift_detected",
    )


def drift_backfill(
    spark: SparkSession, data_dir: str, run_time: datetime = GOLD_END, days: int = 4
) -> DataFrame:
    """Backfill point-in-time drift tests for every six-hourly run in the last ``days`` days."""
    run_times = scheduled_run_times(
        run_time - timedelta(days=days), run_time, FORECAST_INTERVAL
    )
    results = drift.run_exact_ks_tests(
        drift.build_samples_for_runs(
            _read_drift_windows(spark, data_dir, run_time, days), run_times
        )
    )
    return results.select("meter_id", "forecast_date", *drift.TEST_COLUMNS)


def upsert_drift_checks(
    spark: SparkSession, data_dir: str, run_time: datetime = GOLD_END
) -> DataFrame:
    """Upsert this run's test results and return the updated drift table."""
    warehouse = Warehouse.scratch(spark, data_dir, DRIFT_CHECKS)
    save_drift_checks(
        warehouse, materialize(_run_current_tests(spark, data_dir, run_time), "drift")
    )
    return warehouse.table(DRIFT_CHECKS).read()


def drift_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive stored drift detections into episodes, to alert once per episode instead of per run."""
    return drift.find_drift_episodes(read_snapshot(spark, data_dir, DRIFT_CHECKS))


def approx_fleet_drift(
    spark: SparkSession, data_dir: str, run_time: datetime = GOLD_END
) -> DataFrame:
    """Estimate fleet-wide consumption drift for each tariff period."""
    return drift.estimate_fleet_drift(
        _read_drift_windows(spark, data_dir, run_time), run_time
    )
