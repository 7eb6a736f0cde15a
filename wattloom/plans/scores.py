"""Queries that score past forecasts."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from wattloom.functions.clock import scheduled_run_times
from wattloom.jobs.forecasting import update_scores
from wattloom.operators import scoring
from wattloom.plans import GOLD_END
from wattloom.settings import FORECAST_INTERVAL
from wattloom.sources.catalog import FORECASTS, GOLD, SCORES
from wattloom.sources.snapshot import read_snapshot
from wattloom.sources.warehouse import Warehouse


def _read_forecasts_and_gold(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_snapshot(spark, data_dir, FORECASTS), read_snapshot(
        spark, data_dir, GOLD
    )


def latest_scorable_forecast(
    spark: SparkSession, data_dir: str, run_time: datetime = GOLD_END, days: int = 3
) -> DataFrame:
    """Return the latest scorable forecast per meter for each six-hourly run in the last ``days`` days."""
    run_times = scheduled_run_times(
        run_time - timedelta(days=days), run_time, FORECAST_INTERVAL
    )
    return scoring.get_scorable_forecasts(
        read_snapshot(spark, data_dir, FORECASTS), run_times
    )


def score_previous_forecast(
    spark: SparkSession, data_dir: str, run_time: datetime = GOLD_END
) -> DataFrame:
    """Compute errors and interval coverage for each meter's latest forecast whose 72-hour horizon has elapsed."""
    return scoring.score_last_complete(
        *_read_forecasts_and_gold(spark, data_dir), run_time
    )


def score_all_forecasts(
    spark: SparkSession, data_dir: str, run_time: datetime = GOLD_END
) -> DataFrame:
    """Score every stored forecast against the hourly actuals available so far."""
    return scoring.score_all(*_read_forecasts_and_gold(spark, data_dir), run_time)


def upsert_forecast_scores(
    spark: SparkSession, data_dir: str, run_time: datetime = GOLD_END
) -> DataFrame:
    """Upsert this run's scores and return the updated score table. Older rows have a null ``mse``."""
    warehouse = Warehouse.scratch(spark, data_dir, SCORES, FORECASTS, GOLD)
    update_scores(warehouse, run_time)
    return warehouse.table(SCORES).read()


def error_by_lead_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast error and interval coverage by model order and lead time."""
    return scoring.error_by_lead(*_read_forecasts_and_gold(spark, data_dir))


def skill_against_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each meter's forecasts with a seasonal naive baseline that repeats the last known day."""
    return scoring.skill_against_naive(*_read_forecasts_and_gold(spark, data_dir))


def accuracy_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the stored scores by week and model order."""
    return scoring.weekly_trend(read_snapshot(spark, data_dir, SCORES))
