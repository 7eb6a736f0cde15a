"""Model training queries."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.functions.models import format_model_label
from wattloom.jobs import training
from wattloom.operators import fitting, registry, series
from wattloom.plans import GOLD_END
from wattloom.sources.catalog import GOLD, MODEL_RUNS
from wattloom.sources.snapshot import read_recent_gold
from wattloom.sources.warehouse import Warehouse


def _fit_status() -> Column:
    return F.when(F.isnull("fitted"), "failed").otherwise("success").alias("fit_status")


def train_weekly_models(
    spark: SparkSession, data_dir: str, run_time: datetime = GOLD_END
) -> DataFrame:
    """Run weekly training and return each meter's refitted model with the best candidate's holdout metrics."""
    return training.train(
        Warehouse.scratch(spark, data_dir, GOLD), run_time
    ).runs.select(
        "meter_id",
        registry.version_id("started_at").alias("version_id"),
        _fit_status(),
        "n_points",
        "n_train",
        "winner.candidate_idx",
        format_model_label("fitted").alias("model_order"),
        "fitted.*",
        "aic",
        "bic",
        *[f"winner.{metric}" for metric in fitting.HOLDOUT_SCORES],
    )


def retrain_drifted_meters(
    spark: SparkSession, data_dir: str, run_time: datetime = GOLD_END
) -> DataFrame:
    """Retrain drifted meters and flag whether each new model has a lower test MAE than the previous one."""
    return training.retrain_drifted(
        Warehouse.scratch(spark, data_dir, GOLD, MODEL_RUNS), run_time
    ).runs.select(
        "meter_id",
        "ks_statistic",
        _fit_status(),
        format_model_label("fitted").alias("model_order"),
        "fitted.*",
        F.col("winner.test_mae").alias("new_test_mae"),
        "old_run_id",
        "old_test_mae",
        (F.col("winner.test_mae") < F.col("old_test_mae")).alias("improved"),
    )


def fit_candidate_grid(
    spark: SparkSession, data_dir: str, run_time: datetime = GOLD_END
) -> DataFrame:
    """Fit all five candidates per meter by least squares and evaluate them on the holdout set."""
    return fitting.candidate_results(
        series.prepare(read_recent_gold(spark, data_dir, run_time), run_time)
    )


def fit_state_space_likelihood(
    spark: SparkSession, data_dir: str, run_time: datetime = GOLD_END
) -> DataFrame:
    """Fit all five candidates per meter by state-space maximum likelihood and rank them by AIC.

    Neither stationarity nor invertibility is enforced during optimization. A moving-average coefficient
    and its reciprocal have the same likelihood, so the one within [-1, 1] is reported.
    """
    return fitting.rank_by_likelihood(
        series.prepare(read_recent_gold(spark, data_dir, run_time), run_time)
    )


def fit_default_order(
    spark: SparkSession, data_dir: str, run_time: datetime = GOLD_END
) -> DataFrame:
    """Fit the default model (two hourly and two daily lags) to each meter's full series."""
    return fitting.fit_default_order(
        series.prepare(read_recent_gold(spark, data_dir, run_time), run_time)
    )


def fit_pooled_fleet_model(
    spark: SparkSession, data_dir: str, run_time: datetime = GOLD_END
) -> DataFrame:
    """Fit one default-order model across the fleet as a fallback for meters without their own model."""
    return fitting.fit_pooled(
        series.prepare(read_recent_gold(spark, data_dir, run_time), run_time)
    )
