"""Queries that store and serve forecasts."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from wattloom.functions.clock import DAY, midnight
from wattloom.jobs.forecasting import save_batch
from wattloom.jobs.publishing import publish_daily_forecasts
from wattloom.operators import serving, table_checks
from wattloom.plans import GOLD_END
from wattloom.sources.catalog import (
    BREACHES,
    DAILY_FORECAST_RESPONSES,
    FORECAST_BATCH,
    FORECASTS,
    GOLD,
    SILVER,
)
from wattloom.sources.snapshot import read_snapshot, snapshot_as_landing_zone
from wattloom.sources.warehouse import Warehouse
from wattloom.streaming.consumption import watch_interval_breaches

VIEW_START = GOLD_END.date()


def _read_forecasts(
    spark: SparkSession, data_dir: str, day: date, n_days: int = serving.VIEW_DAYS
) -> DataFrame:
    if day is None:
        raise ValueError("a day is required")
    return read_snapshot(
        spark, data_dir, FORECASTS, midnight(day), midnight(day) + n_days * DAY
    )


def check_forecast_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the pending forecast batch and return each meter's errors, warnings and pass/fail status."""
    return table_checks.validate_forecast_batch(
        read_snapshot(spark, data_dir, FORECAST_BATCH)
    )


def replace_forecast_hours(
    spark: SparkSession, data_dir: str, run_time: datetime = GOLD_END
) -> DataFrame:
    """Save the pending batch, replacing all forecasts for the same meter and hour, and return the updated table."""
    warehouse = Warehouse.scratch(spark, data_dir, FORECASTS)
    save_batch(warehouse, read_snapshot(spark, data_dir, FORECAST_BATCH), run_time)
    return warehouse.table(FORECASTS).read()


def latest_forecast_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest and previous predictions for each meter and hour."""
    return serving.get_revisions(read_snapshot(spark, data_dir, FORECASTS))


def serve_day_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the API response for each meter and day as JSON and read the documents back."""
    warehouse = Warehouse.scratch(spark, data_dir, FORECASTS)
    publish_daily_forecasts(warehouse)
    return warehouse.table(DAILY_FORECAST_RESPONSES).read()


def serve_single_day(
    spark: SparkSession, data_dir: str, day: date = VIEW_START
) -> DataFrame:
    """Build the API responses for ``day`` directly from the forecast table."""
    return serving.day_answers(_read_forecasts(spark, data_dir, day, 1))


def forecast_view_72h(
    spark: SparkSession, data_dir: str, day: date = VIEW_START
) -> DataFrame:
    """Return the dashboard's table of hourly predictions for the three days starting on ``day``."""
    return serving.view_table(_read_forecasts(spark, data_dir, day), day)


def forecast_kpis_72h(
    spark: SparkSession, data_dir: str, day: date = VIEW_START
) -> DataFrame:
    """Compute the dashboard KPIs (total, peak and trough) for the three days starting on ``day``."""
    return serving.view_figures(_read_forecasts(spark, data_dir, day), day)


def missing_forecast_days(
    spark: SparkSession, data_dir: str, day: date = VIEW_START
) -> DataFrame:
    """Return each meter's days without a forecast in the three-day dashboard window starting on ``day``."""
    return serving.find_missing_days(
        read_snapshot(spark, data_dir, FORECASTS),
        read_snapshot(spark, data_dir, GOLD),
        day,
    )


def fleet_forecast_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly forecast and actual consumption, summed across all meters."""
    return serving.fleet_totals(
        read_snapshot(spark, data_dir, FORECASTS), read_snapshot(spark, data_dir, GOLD)
    )


def stream_interval_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream readings and return the hours whose final consumption is outside the prediction interval."""
    warehouse = Warehouse.scratch(spark, data_dir, FORECASTS)
    watch_interval_breaches(snapshot_as_landing_zone(data_dir, SILVER), warehouse)
    return warehouse.table(BREACHES).read()
