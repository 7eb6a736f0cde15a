"""Queries that generate forecasts."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.functions.clock import DAY, HOUR, floor_hour, scheduled_run_times
from wattloom.jobs import catch_up
from wattloom.jobs.forecasting import issue_forecasts, run_forecast
from wattloom.jobs.training import train
from wattloom.operators import fitting, forecasting, registry, scoring, series
from wattloom.plans import BACKLOG_END, GOLD_END
from wattloom.settings import FORECAST_INTERVAL, HISTORY_DAYS, HORIZON_HOURS
from wattloom.sources.catalog import (
    DRIFT_CHECKS,
    FORECASTS,
    GOLD,
    MESSAGES,
    MODEL_RUNS,
    RUN_LOG,
    SCORES,
    SILVER,
    TIERS,
)
from wattloom.sources.snapshot import (
    read_snapshot,
    read_recent_gold,
    snapshot_as_landing_zone,
)
from wattloom.sources.warehouse import Warehouse


def _series_with_models(
    spark: SparkSession, data_dir: str, run_time: datetime
) -> DataFrame:
    models = registry.get_usable_models(read_snapshot(spark, data_dir, MODEL_RUNS))
    return series.prepare(read_recent_gold(spark, data_dir, run_time), run_time).join(
        models, "meter_id"
    )


def _forecast_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    return Warehouse.scratch(
        spark, data_dir, GOLD, MODEL_RUNS, FORECASTS, SCORES, DRIFT_CHECKS
    )


def forecast_stored_model(
    spark: SparkSession, data_dir: str, run_time: datetime = GOLD_END
) -> DataFrame:
    """Forecast 72 hours with 80% prediction intervals from each meter's recent series and stored model."""
    projected = forecasting.with_projection(
        _series_with_models(spark, data_dir, run_time)
    )
    return forecasting.forecast_hours(projected).select(*FORECASTS.columns)


def forecast_six_hourly_run(
    spark: SparkSession, data_dir: str, run_time: datetime = GOLD_END
) -> DataFrame:
    """Run the forecast job and return a summary per meter. ``run_id`` identifies the model used."""
    return run_forecast(_forecast_warehouse(spark, data_dir), run_time).meters.select(
        "meter_id",
        "run_status",
        F.col("model_run_id").alias("run_id"),
        "n_points",
        F.col("mean_kwh").alias("mean_consumption"),
        F.col("std_sample").alias("std_consumption"),
        F.when(F.col("run_status") == "ok", series.hour_after(1)).alias("first_hour"),
        "mean_forecast",
        *[f"score.{metric}" for metric in ("mae", "rmse", "mape", "coverage_80")],
        "ks_statistic",
        "ks_pvalue",
        "drift_detected",
    )


def forecast_run_log(
    spark: SparkSession, data_dir: str, run_time: datetime = GOLD_END
) -> DataFrame:
    """Run the forecast job and return its logged parameters and metrics."""
    warehouse = _forecast_warehouse(spark, data_dir)
    run_forecast(warehouse, run_time)
    return warehouse.table(RUN_LOG).read()


def train_and_forecast(
    spark: SparkSession, data_dir: str, run_time: datetime = GOLD_END
) -> DataFrame:
    """Train models by maximum likelihood, register them in an empty registry, and return their forecasts."""
    warehouse = Warehouse.scratch(spark, data_dir, GOLD)
    train(warehouse, run_time, exact=True)
    return issue_forecasts(warehouse, run_time).forecasts


def forecast_with_pooled_fallback(
    spark: SparkSession, data_dir: str, run_time: datetime = GOLD_END
) -> DataFrame:
    """Forecast and save the next 72 hours, falling back to the pooled fleet model for meters without their own.

    Every meter with a series gets a forecast, regardless of series length. ``model_source`` identifies the model used.
    """
    run = issue_forecasts(
        Warehouse.scratch(spark, data_dir, GOLD, MODEL_RUNS),
        run_time,
        pooled_fallback=True,
    )
    return forecasting.forecast_hours(run.meters).select(
        *FORECASTS.columns, "model_source"
    )


def catch_up_and_forecast(
    spark: SparkSession, data_dir: str, run_time: datetime = BACKLOG_END
) -> DataFrame:
    """Process the message backlog through all layers and return forecasts based on the updated data."""
    warehouse = Warehouse.scratch(spark, data_dir, TIERS, SILVER, GOLD, MODEL_RUNS)
    return catch_up.catch_up_and_forecast(
        snapshot_as_landing_zone(data_dir, MESSAGES), warehouse, run_time
    ).forecasts


def forecast_seasonal_naive(
    spark: SparkSession, data_dir: str, run_time: datetime = GOLD_END
) -> DataFrame:
    """Generate the seasonal naive baseline by repeating each meter's last 24 hours for three days."""
    return forecasting.seasonal_naive(
        series.prepare(read_recent_gold(spark, data_dir, run_time), run_time)
    )


def forecast_seasonal_ar1(
    spark: SparkSession, data_dir: str, run_time: datetime = GOLD_END
) -> DataFrame:
    """Forecast with an AR(1) model fitted at query time to the 24-hour seasonal differences."""
    return forecasting.seasonal_ar1(
        series.prepare(read_recent_gold(spark, data_dir, run_time), run_time)
    )


def holdout_stored_model(
    spark: SparkSession, data_dir: str, run_time: datetime = GOLD_END
) -> DataFrame:
    """Evaluate each stored model on the last 30% of its meter's current series."""
    scored = forecasting.with_holdout_scores(
        _series_with_models(spark, data_dir, run_time).filter(
            forecasting.has_enough_training_hours()
        )
    )
    return scored.select(
        "meter_id", "run_id", "n_train", "n_test", *fitting.HOLDOUT_SCORES
    )


def backtest_rolling_origin(
    spark: SparkSession, data_dir: str, run_time: datetime = GOLD_END, days: int = 4
) -> DataFrame:
    """Backtest the last ``days`` days of six-hourly forecasts whose horizon ends by ``run_time``."""
    last_origin = run_time - timedelta(hours=HORIZON_HOURS)
    first_origin = last_origin - timedelta(days=days)
    scores = scoring.backtest(
        read_snapshot(
            spark,
            data_dir,
            GOLD,
            floor_hour(first_origin) - HISTORY_DAYS * DAY,
            run_time + HOUR,
        ),
        read_snapshot(spark, data_dir, MODEL_RUNS),
        scheduled_run_times(first_origin, last_origin, FORECAST_INTERVAL),
    )
    return scores.drop("mse", "mape")
