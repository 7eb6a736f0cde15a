"""Queries over tracked runs and their models."""

from pyspark.sql import DataFrame, SparkSession

from wattloom.functions.models import format_model_label
from wattloom.jobs import training
from wattloom.operators import registry, run_log, scoring
from wattloom.sources.catalog import (
    DRIFT_CHECKS,
    MODEL_ARCHIVE,
    MODEL_RUNS,
    RUN_LOG,
    SCORES,
)
from wattloom.sources.snapshot import read_snapshot
from wattloom.sources.warehouse import Warehouse


def latest_model_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model that the forecast job loads for each meter, along with its source."""
    selected_models = registry.choose_models(read_snapshot(spark, data_dir, MODEL_RUNS))
    label = format_model_label("fitted").alias("model_order")
    return selected_models.select(
        "meter_id", "model_source", "run_id", "started_at", label, "fitted.sigma2"
    )


def select_best_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest-AIC candidate in each tracked training run and its AIC margin over the next best."""
    return registry.get_best_candidates(read_snapshot(spark, data_dir, MODEL_RUNS))


def export_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the trained models to an archive versioned by training hour and return its entries."""
    archive_path = Warehouse.scratch(spark).path(MODEL_ARCHIVE)
    archive = training.export_models(
        read_snapshot(spark, data_dir, MODEL_RUNS), archive_path
    )
    return registry.flatten_archive_entries(archive.read())


def run_log_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the candidates from tracked training runs to the run log and return the log in long format."""
    warehouse = Warehouse.scratch(spark)
    training.save_run_log(
        warehouse, run_log.candidate_entries(read_snapshot(spark, data_dir, MODEL_RUNS))
    )
    return warehouse.table(RUN_LOG).read().drop("started_at")


def model_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast MAE and drift counts per meter and registered model version, with the previous version's MAE."""
    return scoring.version_history(
        *(
            read_snapshot(spark, data_dir, spec)
            for spec in (MODEL_RUNS, SCORES, DRIFT_CHECKS)
        )
    )
