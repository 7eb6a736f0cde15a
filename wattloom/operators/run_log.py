"""The run log: one row per parameter or metric of a run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.functions.clock import format_hour, iso_hour
from wattloom.functions.models import (
    format_model_label,
    get_model_order,
    format_order,
    format_seasonal_order,
)
from wattloom.functions.numbers import column, is_finite
from wattloom.operators.fitting import HOLDOUT_SCORES
from wattloom.operators.registry import FORECAST, TRAIN, version_id
from wattloom.settings import HISTORY_DAYS, HORIZON_HOURS, TRAIN_PERCENT
from wattloom.sources.catalog import GOLD

# Error messages are truncated in the log; the run record keeps the full text.
MAX_ERROR_LENGTH = 240

# Metric names under which a forecast run logs the scores of its latest complete forecast.
_SCORE_PREFIX = f"performance_last{HORIZON_HOURS}h_"
_SCORE_NAMES = {
    "mae": "mae_kwh",
    "mse": "mse_kwh2",
    "rmse": "rmse_kwh",
    "mape": "mape_pct",
    "coverage_80": "coverage_interval80_pct",
    "n_points": "n_points",
}


def _entry(kind: str, key: str, param_text: Column, metric_value: Column) -> Column:
    return F.struct(
        F.lit(kind).alias("entry_kind"),
        F.lit(key).alias("entry_key"),
        param_text.cast("string").alias("param_text"),
        metric_value.cast("double").alias("metric_value"),
    )


def _param(key: str, value: Column | str) -> Column:
    """Build a parameter entry, which is omitted from the log if the value is null."""
    return F.when(F.isnotnull(value), _entry("param", key, column(value), F.lit(None)))


def _metric(key: str, value: Column | str, condition: Column | None = None) -> Column:
    """Build a metric entry, logged only if ``condition`` is true (by default, if the value is finite)."""
    return F.when(
        is_finite(value) if condition is None else condition,
        _entry("metric", key, F.lit(None), column(value)),
    )


def _to_log_rows(
    runs: DataFrame, entries: list[Column], prefix: Column | None = None
) -> DataFrame:
    key = (
        F.col("entry.entry_key")
        if prefix is None
        else F.concat(prefix, "entry.entry_key")
    )
    exploded = runs.withColumn("entry", F.explode(F.array(*entries))).filter(
        F.isnotnull("entry")
    )
    return exploded.select(
        "run_id",
        "meter_id",
        "started_at",
        "entry.entry_kind",
        key.alias("entry_key"),
        "entry.param_text",
        "entry.metric_value",
    )


def _shared_params(phase: str) -> list[Column]:
    p, q, seasonal_p = get_model_order("fitted")
    return [
        _entry("tag", "phase", F.lit(phase), F.lit(None)),
        _param("order", format_order(p, q)),
        _param("seasonal_order", format_seasonal_order(seasonal_p)),
        _param("history_days", F.lit(HISTORY_DAYS)),
        _param("n_periods", F.lit(HORIZON_HOURS)),
        _param("n_points", "n_points"),
        _param("source", F.lit(GOLD.name)),
    ]


def candidate_entries(runs: DataFrame) -> DataFrame:
    """Build log rows for the order, status, error and scores of each training candidate with an index.

    AIC and BIC are logged even when they are missing, so a failed fit shows up in charts.
    Hold-out scores are logged only if the hold-out set was scored.
    """
    candidates = runs.filter(F.col("phase") == TRAIN).select(
        "run_id", "meter_id", "started_at", F.inline("candidates")
    )
    has_mae, has_mape = (
        F.isnotnull(score) & ~F.isnan(score) for score in ("test_mae", "test_mape")
    )
    entries = [
        _param("order", format_order(F.col("p"), F.col("q"))),
        _param("seasonal_order", format_seasonal_order(F.col("seasonal_p"))),
        _param("status", "fit_status"),
        _param(
            "error",
            F.when(
                F.col("error_text") != "",
                F.substring("error_text", 1, MAX_ERROR_LENGTH),
            ),
        ),
        _metric("aic", "aic", F.lit(True)),
        _metric("bic", "bic", F.lit(True)),
        _metric("test_mae", "test_mae", has_mae),
        _metric("test_rmse", "test_rmse", has_mae),
        _metric("test_mape", "test_mape", has_mae & has_mape),
    ]
    prefix = F.concat(
        F.lit("candidate_"), F.col("candidate_idx").cast("string"), F.lit("_")
    )
    return _to_log_rows(
        candidates.filter(F.isnotnull("candidate_idx")), entries, prefix
    )


def training_entries(runs: DataFrame) -> DataFrame:
    """Build log rows for training runs: settings, series statistics, final model and candidates."""
    entries = [
        *_shared_params(TRAIN),
        _param("run_name", F.concat(F.lit("training_"), version_id("started_at"))),
        _param("best_model_name", format_model_label("fitted")),
        _param("candidates_count", F.array_size("candidates")),
        _param("n_train", "n_train"),
        _param("n_test", F.col("n_points") - F.col("n_train")),
        _param("train_ratio", F.lit(TRAIN_PERCENT / 100)),
        _param("registry_version", "registry_version"),
        _param(
            "archive_version", F.when(F.isnotnull("fitted"), version_id("started_at"))
        ),
        _metric("aic", "aic"),
        _metric("bic", "bic"),
        _metric("mean_consumption", "mean_kwh"),
        _metric("std_consumption", "std_population"),
        *[_metric(score, f"winner.{score}") for score in HOLDOUT_SCORES],
    ]
    return _to_log_rows(runs, entries).unionByName(candidate_entries(runs))


def forecast_entries(runs: DataFrame) -> DataFrame:
    """Build log rows for forecast runs: settings, model, series statistics, drift and latest scores."""
    entries = [
        *_shared_params(FORECAST),
        _param(
            "run_name",
            F.concat(
                F.lit("forecast_"), format_hour("started_at", "yyyyMMdd'_'", "0000")
            ),
        ),
        _param("forecast_date", iso_hour("started_at")),
        _param("run_status", "run_status"),
        _param("model_run_id", "model_run_id"),
        _param("model_source", "model_source"),
        _metric("mean_consumption", "mean_kwh"),
        _metric("std_consumption", "std_sample"),
        _metric("mean_forecast", "mean_forecast"),
        _metric("ks_statistic", "ks_statistic", F.lit(True)),
        _metric("ks_pvalue", "ks_pvalue", F.lit(True)),
        _metric("drift_detected", F.col("drift_detected").cast("double")),
        *[
            _metric(_SCORE_PREFIX + name, f"score.{score}")
            for score, name in _SCORE_NAMES.items()
        ],
    ]
    return _to_log_rows(runs, entries)
