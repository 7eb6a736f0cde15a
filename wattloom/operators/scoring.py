"""Evaluate forecasts against actual consumption. Actuals are used as measured, without gap filling or capping."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattloom.functions.clock import (
    add_hours,
    explode_hours,
    floor_hour,
    epoch_hour,
    hour_of_day,
    hours_between,
    in_any_period,
    midnight,
    utc_day,
    week_start,
)
from wattloom.functions.numbers import finite_or_null, is_finite, percent
from wattloom.operators import forecasting, registry, series
from wattloom.operators.consumption import hourly_totals
from wattloom.operators.quantiles import summarize_with_quantiles
from wattloom.operators.skew import (
    broadcast_if_small,
    keep_latest,
    with_neighbours,
    with_running_max,
)
from wattloom.settings import HISTORY_DAYS, HORIZON_HOURS, SEASON_HOURS
from wattloom.sources.catalog import SCORES
from wattloom.sources.folders import materialize


def _lead_hours() -> Column:
    return hours_between("forecast_date", "hour_ts")


def _in_horizon(horizon: int) -> Column:
    return _lead_hours().between(1, horizon)


def _absolute_error() -> Column:
    return F.abs(F.col("actual_kwh") - finite_or_null("predicted_kwh"))


def _is_covered() -> Column:
    """Check whether the actual is in the prediction interval; null if it is missing or either bound is not finite."""
    has_interval = is_finite("lower_kwh") & is_finite("upper_kwh")
    return F.when(
        has_interval,
        F.col("actual_kwh").between(F.col("lower_kwh"), F.col("upper_kwh")),
    )


def _aggregate_scores(
    forecasts_with_actuals: DataFrame, keys: list[str], *extra_aggs: Column
) -> DataFrame:
    """Compute error metrics and interval coverage for each group with at least one scored hour.

    Coverage uses every hour with an actual and finite bounds, regardless of the point prediction.
    """
    error, covered = F.col("error"), F.col("covered")
    hourly_errors = forecasts_with_actuals.withColumns(
        {"error": _absolute_error(), "covered": _is_covered()}
    )
    scores = hourly_errors.groupBy(*keys).agg(
        F.count(error).cast("int").alias("n_points"),
        F.avg(error).alias("mae"),
        F.avg(error * error).alias("mse"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(percent(error, "actual_kwh")).alias("mape"),
        percent(F.count_if(covered), F.count(covered)).alias("coverage_80"),
        *extra_aggs,
    )
    return scores.filter(F.col("n_points") > 0)


def get_actuals(
    gold: DataFrame, forecasts: DataFrame, start_col: Column | str
) -> DataFrame:
    """Return hourly totals as ``actual_kwh``, starting at the minimum ``start_col`` in the forecasts.

    The gold table has far more history than the forecasts, so this lower bound is pushed down to its scan.
    """
    return _to_actuals(
        gold.filter(F.col("hour_ts") >= forecasts.select(F.min(start_col)).scalar())
    )


def _to_actuals(gold: DataFrame) -> DataFrame:
    return hourly_totals(gold).select(
        "meter_id", "hour_ts", F.col("consumption_kwh").alias("actual_kwh")
    )


def get_scorable_forecasts(
    forecasts: DataFrame, run_times: list[datetime], horizon: int = HORIZON_HOURS
) -> DataFrame:
    """Return the latest forecast with an elapsed horizon for each meter and ``run_ts``, or null if none exists."""
    hour_counts = forecasts.groupBy("meter_id", "forecast_date").agg(
        F.count_if(_in_horizon(horizon)).alias("n_hours")
    )
    scorable_date = F.when(
        add_hours("forecast_date", horizon) <= F.col("run_ts"), F.col("forecast_date")
    )
    return (
        hour_counts.withColumn("run_ts", explode_hours(run_times))
        .groupBy("meter_id", "run_ts")
        .agg(
            F.max(scorable_date).alias("forecast_date"),
            F.coalesce(F.max_by("n_hours", scorable_date), F.lit(0))
            .cast("int")
            .alias("n_hours"),
        )
    )


def get_scoring_inputs(
    forecasts: DataFrame,
    gold: DataFrame,
    run_time: datetime,
    horizon: int = HORIZON_HOURS,
) -> tuple[DataFrame, DataFrame]:
    """Return each meter's latest forecast with an elapsed horizon, and the gold rows for that horizon.

    The latest forecast dates are materialized once. Both scans are pruned to the days needed by any meter,
    then each meter is filtered to its own horizon, so a long-decommissioned meter adds no work for the others.
    """
    complete = forecasts.filter(
        F.col("forecast_date") <= floor_hour(run_time) - timedelta(hours=horizon)
    )
    latest_dates = materialize(
        complete.groupBy("meter_id").agg(F.max("forecast_date").alias("forecast_date")),
        "issues",
    )
    counts_by_day = dict(
        latest_dates.groupBy(utc_day("forecast_date")).count().collect()
    )
    latest_dates = broadcast_if_small(latest_dates, sum(counts_by_day.values()))
    scan_filter = in_any_period(
        "hour_ts", map(midnight, counts_by_day), timedelta(days=1, hours=horizon)
    )
    return (
        forecasts.filter(scan_filter & _in_horizon(horizon)).join(
            latest_dates, ["meter_id", "forecast_date"], "left_semi"
        ),
        gold.filter(scan_filter)
        .join(latest_dates, "meter_id")
        .filter(_in_horizon(horizon)),
    )


def score_last_complete(
    forecasts: DataFrame,
    gold: DataFrame,
    run_time: datetime,
    horizon: int = HORIZON_HOURS,
) -> DataFrame:
    """Score each meter's latest forecast with an elapsed horizon, without falling back to older forecasts."""
    run_hour = floor_hour(run_time)
    predictions, observations = get_scoring_inputs(forecasts, gold, run_hour, horizon)
    scores = _aggregate_scores(
        predictions.join(_to_actuals(observations), ["meter_id", "hour_ts"], "left"),
        ["meter_id", "forecast_date"],
        F.min_by("model_order", "hour_ts").alias("model_order"),
    )
    with_metadata = scores.withColumns(
        {"evaluation_date": F.lit(run_hour), "horizon_hours": F.lit(horizon)}
    )
    return with_metadata.select(*SCORES.columns)


def _with_actuals(forecasts: DataFrame, gold: DataFrame, horizon: int) -> DataFrame:
    actuals = get_actuals(gold, forecasts, "forecast_date")
    return forecasts.filter(_in_horizon(horizon)).join(actuals, ["meter_id", "hour_ts"])


def score_all(
    forecasts: DataFrame,
    gold: DataFrame,
    run_time: datetime,
    horizon: int = HORIZON_HOURS,
) -> DataFrame:
    """Score every forecast on the hours observed so far, setting ``is_complete`` if its horizon has elapsed."""
    is_complete = F.col("forecast_date") <= floor_hour(run_time) - timedelta(
        hours=horizon
    )
    forecasts_with_actuals = _with_actuals(forecasts, gold, horizon).withColumn(
        "is_complete", is_complete
    )
    return _aggregate_scores(
        forecasts_with_actuals, ["meter_id", "forecast_date", "is_complete"]
    )


def error_by_lead(
    forecasts: DataFrame, gold: DataFrame, horizon: int = HORIZON_HOURS
) -> DataFrame:
    """Compute error metrics, including the exact median, and coverage across meters by model order and lead time."""
    error, covered = F.col("error"), F.col("covered")
    errors = _with_actuals(forecasts, gold, horizon).select(
        "model_order",
        _lead_hours().alias("lead_hours"),
        _absolute_error().alias("error"),
        _is_covered().alias("covered"),
    )
    agg_exprs = [
        F.count(error).alias("n_points"),
        F.avg(error).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        percent(F.count_if(covered), F.count(covered)).alias("coverage_80"),
    ]
    keys = ["model_order", "lead_hours"]
    summary = summarize_with_quantiles(
        materialize(errors, "errors"),
        keys,
        "error",
        {"median_abs_error": 0.5},
        agg_exprs,
    )
    return summary.filter(F.col("n_points") > 0).select(
        *keys, "n_points", "mae", "rmse", "median_abs_error", "coverage_80"
    )


def skill_against_naive(
    forecasts: DataFrame, gold: DataFrame, horizon: int = HORIZON_HOURS
) -> DataFrame:
    """Compare each meter's MAE with a seasonal naive baseline that repeats the day before ``forecast_date``.

    A ``mae_ratio`` below 1 means the model outperforms the baseline.
    """
    # Attach same-hour values from previous days to each actual, so the forecasts are joined only once.
    same_hour_window = Window.partitionBy("meter_id", hour_of_day("hour_ts")).orderBy(
        epoch_hour("hour_ts")
    )
    seasonal_lags = range(SEASON_HOURS, horizon + SEASON_HOURS + 1, SEASON_HOURS)
    lagged_actuals = F.array(
        *[
            F.first("actual_kwh").over(same_hour_window.rangeBetween(-lag, -lag))
            for lag in seasonal_lags
        ]
    )
    actuals = get_actuals(gold, forecasts, add_hours("forecast_date", -SEASON_HOURS))
    forecasts_with_actuals = (
        forecasts.filter(_in_horizon(horizon) & is_finite("predicted_kwh"))
        .join(
            actuals.withColumn("days_before", lagged_actuals), ["meter_id", "hour_ts"]
        )
        .withColumn(
            "naive_kwh",
            F.get("days_before", (_lead_hours() / SEASON_HOURS).cast("int")),
        )
        .filter(F.isnotnull("naive_kwh"))
    )
    meter_scores = forecasts_with_actuals.groupBy("meter_id").agg(
        F.count("*").alias("n_points"),
        F.avg(_absolute_error()).alias("model_mae"),
        F.avg(F.abs(F.col("actual_kwh") - F.col("naive_kwh"))).alias("naive_mae"),
    )
    return meter_scores.withColumn("mae_ratio", F.try_divide("model_mae", "naive_mae"))


def weekly_trend(scores: DataFrame, horizon: int = HORIZON_HOURS) -> DataFrame:
    """Aggregate each forecast's latest scores by week and model order, weighted by the number of scored hours."""

    def weighted_mean(score: Column) -> Column:
        return F.sum(score * F.col("n_points")) / F.sum(
            F.when(F.isnotnull(score), F.col("n_points"))
        )

    evaluations = scores.filter(F.col("horizon_hours") == horizon).drop(
        "horizon_hours", "mse", "mape"
    )
    latest = keep_latest(
        evaluations, ["meter_id", "forecast_date"], ["evaluation_date"]
    )
    return (
        latest.filter(F.col("n_points") >= 1)
        .groupBy(week_start("forecast_date").alias("week_start"), "model_order")
        .agg(
            F.count("*").alias("n_forecasts"),
            F.count_distinct("meter_id").alias("n_meters"),
            weighted_mean(finite_or_null("mae")).alias("mae"),
            F.sqrt(
                weighted_mean(finite_or_null("rmse") * finite_or_null("rmse"))
            ).alias("rmse"),
            weighted_mean(finite_or_null("coverage_80")).alias("coverage_80"),
        )
    )


def version_history(
    runs: DataFrame,
    scores: DataFrame,
    drift_checks: DataFrame,
    horizon: int = HORIZON_HOURS,
) -> DataFrame:
    """Summarize each registered version's scores and drift checks while it was its meter's active (highest) version.

    Versions, scores and checks are unioned into one timeline per meter to avoid joining every score to every version.
    """
    registered = runs.select(
        "meter_id", "registry_version", "run_id", "started_at"
    ).dropna(subset="registry_version")
    versions = keep_latest(registered, ["meter_id", "registry_version"], ["run_id"])
    evaluations = scores.filter(F.col("horizon_hours") == horizon)
    evaluations = evaluations.select(
        "meter_id", "forecast_date", "evaluation_date", "mae", "n_points"
    )
    latest = keep_latest(
        evaluations, ["meter_id", "forecast_date"], ["evaluation_date"]
    ).drop("evaluation_date")
    timeline = (
        versions.withColumn("forecast_date", F.col("started_at"))
        .unionByName(
            latest.filter(is_finite("mae") & (F.col("n_points") > 0)),
            allowMissingColumns=True,
        )
        .unionByName(
            drift_checks.selectExpr(
                "meter_id", "forecast_date", "drift_detected IS TRUE AS drifted"
            ),
            True,
        )
    )
    with_active_version = with_running_max(
        materialize(timeline, "timeline"),
        ["meter_id"],
        "forecast_date",
        F.col("registry_version"),
        "in_force",
    )
    attributed_version = F.coalesce("registry_version", "in_force").alias(
        "registry_version"
    )
    version_stats = with_active_version.dropna(subset="in_force").groupBy(
        "meter_id", attributed_version
    )
    version_stats = version_stats.agg(
        F.max("run_id").alias("run_id"),
        F.max("started_at").alias("started_at"),
        F.count("mae").alias("n_forecasts"),
        (F.sum(F.col("mae") * F.col("n_points")) / F.sum("n_points")).alias("mae"),
        F.count("drifted").alias("n_checks"),
        F.count_if("drifted").alias("n_drifted"),
    )
    with_previous = with_neighbours(
        materialize(version_stats, "versions"), ["meter_id"], ["registry_version"]
    )
    return with_previous.select(
        *version_stats.columns[:-2],
        F.col("previous.mae").alias("previous_mae"),
        "n_checks",
        "n_drifted",
    )


def backtest(
    gold: DataFrame,
    runs: DataFrame,
    run_times: list[datetime],
    days: int = HISTORY_DAYS,
    horizon: int = HORIZON_HOURS,
) -> DataFrame:
    """Replay the forecast job at past run times using point-in-time data and models, and score each replay.

    A meter's history row also holds the hours after each run, so the replayed forecasts are
    scored in the partition that produces them, without a shuffle.
    """
    histories = series.build_history_for_runs(
        gold, run_times, timedelta(days=days), timedelta(hours=horizon)
    )
    prepared_series = series.prepare_at_forecast_dates(
        histories.join(registry.get_models_as_of(runs, run_times), "meter_id"), days
    )
    forecasts = forecasting.forecast_hours(
        forecasting.with_projection(prepared_series, horizon)
    )
    forecasts_with_actuals = forecasts.filter(
        F.col("hour_ts") > F.col("forecast_date")
    ).withColumn(
        "actual_kwh", F.get("observed_kwh", hours_between("history_start", "hour_ts"))
    )
    return _aggregate_scores(
        forecasts_with_actuals, ["meter_id", "forecast_date", "run_id"]
    )
