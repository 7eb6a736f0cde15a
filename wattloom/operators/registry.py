"""Model registry built on tracked runs: model selection, registration and archiving."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattloom.functions.clock import (
    explode_hours,
    floor_hour,
    hour_digits,
    iso_hour,
    utc_hour,
)
from wattloom.functions.models import is_loadable, format_model_label
from wattloom.functions.numbers import finite_or_null
from wattloom.operators.fitting import HOLDOUT_SCORES, rank_candidates
from wattloom.operators.skew import keep_latest
from wattloom.settings import HISTORY_DAYS, HORIZON_HOURS, SarimaOrder

TRAIN, FORECAST = "train", "forecast"

# Number of most recent training runs to try when the registered model is not loadable.
FALLBACK_RUNS = 20

# Maps each tracked candidate field to its source field. The tracked AIC is the one used for model selection.
_TRACKED_FIELDS = {
    name: name
    for name in (
        "candidate_idx",
        *SarimaOrder._fields,
        "fit_status",
        "error_text",
        "aic",
        "bic",
        *HOLDOUT_SCORES,
    )
} | {"aic": "common_aic"}


def run_id_for(phase: str, run_time: datetime) -> Column:
    """Return a deterministic run ID per meter, so a rerun overwrites its earlier rows."""
    return F.xxhash64(F.lit(phase), F.lit(floor_hour(run_time)), "meter_id")


def version_id(timestamp: Column | str) -> Column:
    return F.lpad(hour_digits(timestamp).cast("string"), 10, "0")


def choose_models(runs: DataFrame, keys: Sequence[str] = ("meter_id",)) -> DataFrame:
    """Select each key's latest registered model if loadable, else its newest loadable recent training run.

    ``model_source`` is 'registry', 'run' or 'none'. Both lookups prune lower-ranked runs before the
    shuffle, so a meter with many failed runs does not cause skew.
    """
    runs = runs.select(
        *keys, "run_id", "phase", "started_at", "registry_version", "fitted"
    )
    registered = keep_latest(runs, keys, ["registry_version", "run_id"])
    registered = registered.withColumn(
        "attempt", F.when(F.isnotnull("registry_version"), 0)
    )
    recency_window = Window.partitionBy(*keys).orderBy(
        F.desc("started_at"), F.desc("run_id")
    )
    training_runs = runs.filter(F.col("phase") == TRAIN).withColumn(
        "attempt", F.row_number().over(recency_window)
    )
    attempts = registered.unionByName(
        training_runs.filter(F.col("attempt") <= FALLBACK_RUNS)
    )

    run = F.struct("attempt", "run_id", "started_at", "fitted")
    selected = attempts.groupBy(*keys).agg(
        F.min_by(run, F.when(is_loadable("fitted"), F.col("attempt"))).alias("run")
    )
    source = (
        F.when(F.isnull("run"), "none")
        .when(F.col("run.attempt") == 0, "registry")
        .otherwise("run")
    )
    return selected.select(
        *keys,
        source.alias("model_source"),
        "run.run_id",
        "run.started_at",
        "run.fitted"
    )


def get_usable_models(
    runs: DataFrame, keys: Sequence[str] = ("meter_id",)
) -> DataFrame:
    """Return ``run_id``, ``fitted`` and ``model_source`` for each key that has a loadable model."""
    eligible = runs.filter((F.col("phase") == TRAIN) | F.isnotnull("registry_version"))
    return (
        choose_models(eligible, keys).filter(F.isnotnull("run_id")).drop("started_at")
    )


def get_models_as_of(runs: DataFrame, run_times: list[datetime]) -> DataFrame:
    """Return the model that each meter would have loaded as of each past ``forecast_date``."""
    runs_by_date = runs.withColumn("forecast_date", explode_hours(run_times))
    return get_usable_models(
        runs_by_date.filter(F.col("started_at") <= F.col("forecast_date")),
        ["meter_id", "forecast_date"],
    )


def get_best_candidates(runs: DataFrame) -> DataFrame:
    """Return the best candidate of each training run and its AIC margin over the runner-up."""
    ranked = runs.filter(F.col("phase") == TRAIN).withColumn(
        "ranked", rank_candidates("candidates")
    )
    best = F.get("ranked", 0)
    runner_up = F.get("ranked", 1)
    return ranked.select(
        "run_id",
        "meter_id",
        F.coalesce(F.array_size(F.array_compact("candidates")), F.lit(0)).alias(
            "n_candidates"
        ),
        F.coalesce(F.array_size("ranked"), F.lit(0)).alias("n_eligible"),
        best["candidate_idx"].alias("candidate_idx"),
        best["aic"].alias("aic"),
        finite_or_null(best["test_mae"]).alias("test_mae"),
        (runner_up["aic"] - best["aic"]).alias("aic_margin"),
    )


def to_registered_runs(
    training_results: DataFrame, stored_runs: DataFrame, run_time: datetime
) -> DataFrame:
    """Convert training results to runs, registering each fitted model as its meter's next version.

    Reruns and backfills never change which run is active: a rerun keeps its version, and
    a run older than an already registered one is tracked without a version.
    """
    version = F.col("registry_version")
    registry_state = stored_runs.filter(version.isNotNull()).groupBy("meter_id")
    registry_state = registry_state.agg(
        F.max(F.when(F.col("run_id") == run_id_for(TRAIN, run_time), version)).alias(
            "own_version"
        ),
        F.max(version).alias("last_version"),
        F.bool_or(utc_hour("started_at") > floor_hour(run_time)).alias("is_outdated"),
    )
    next_version = F.when(
        ~F.col("is_outdated").eqNullSafe(True), F.coalesce("last_version", F.lit(0)) + 1
    )

    def select_tracked_fields(candidate: Column) -> Column:
        return F.struct(
            *[candidate[source].alias(name) for name, source in _TRACKED_FIELDS.items()]
        )

    runs = training_results.join(registry_state, "meter_id", "left").withColumns(
        {
            "phase": F.lit(TRAIN),
            "started_at": F.col("forecast_date"),
            "registry_version": F.when(
                F.isnotnull("fitted"), F.coalesce("own_version", next_version)
            ),
            "candidates": F.transform("candidates", select_tracked_fields),
        }
    )
    return runs.drop("own_version", "last_version", "is_outdated")


def build_archive_entries(runs: DataFrame) -> DataFrame:
    """Return the latest loadable training run per meter and hour, with its metadata."""
    loadable_runs = runs.filter(
        (F.col("phase") == TRAIN) & is_loadable("fitted")
    ).select(
        "meter_id",
        "run_id",
        "started_at",
        utc_hour("started_at").alias("trained_hour"),
        F.col("fitted").alias("model"),
    )
    metadata = F.struct(
        iso_hour("trained_hour").alias("train_date"),
        format_model_label("model").alias("model_order"),
        F.lit(HISTORY_DAYS).alias("history_days"),
        F.lit(HORIZON_HOURS).alias("n_periods"),
    )
    latest = keep_latest(
        loadable_runs, ["meter_id", "trained_hour"], ["started_at", "run_id"]
    )
    return latest.select(
        "meter_id", "run_id", "trained_hour", metadata.alias("metadata"), "model"
    )


def flatten_archive_entries(entries: DataFrame) -> DataFrame:
    """Flatten the metadata and model structs of archive entries into top-level columns."""
    version = version_id("trained_hour").alias("version_id")
    return entries.select("meter_id", version, "run_id", "metadata.*", "model.*")
