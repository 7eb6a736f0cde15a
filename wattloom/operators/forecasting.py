"""Forecasts with 80% prediction intervals, from stored models or the seasonal naive and AR(1) baselines."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattloom.functions.models import format_model_label
from wattloom.functions.numbers import (
    array_mean,
    array_sum,
    transform_with_scalar,
    clip_at_zero,
    fast_round,
)
from wattloom.functions.projection import forecast_series
from wattloom.operators.fitting import (
    holdout_errors,
    holdout_scores,
    with_train_test_split,
)
from wattloom.operators.series import NO_VARIATION, hour_after, train_size
from wattloom.settings import HORIZON_HOURS, SEASON_HOURS, WARM_UP_HOURS, Z_80

POOLED = "pooled"


def prediction_columns(mean: Column, standard_error: Column) -> list[Column]:
    """Return the point forecast and its 80% interval. Only the upper bound may be negative."""
    margin = Z_80 * standard_error
    return [
        fast_round(clip_at_zero(mean), 9).alias("predicted_kwh"),
        fast_round(clip_at_zero(mean - margin), 9).alias("lower_kwh"),
        fast_round(mean + margin, 9).alias("upper_kwh"),
    ]


def run_status() -> Column:
    """Return 'ok' or the reason there is no forecast. Expects series rows joined to their model."""
    is_too_short = F.array_size("series_kwh") < WARM_UP_HOURS
    return (
        F.when(F.isnull("fitted"), "no_model")
        .when(is_too_short, "too_short")
        .otherwise("ok")
    )


def with_projection(series: DataFrame, horizon: int = HORIZON_HOURS) -> DataFrame:
    """Forecast each series with its ``fitted`` model, of any order, without refitting.

    Adds ``model_order`` and ``projection``, which is empty unless the run status is 'ok'.
    """
    projection = forecast_series(F.col("series_kwh"), F.col("fitted"), F.lit(horizon))
    return series.withColumns(
        {"projection": projection, "model_order": format_model_label("fitted")}
    )


def with_fallback(series: DataFrame, horizon: int = HORIZON_HOURS) -> DataFrame:
    """Apply ``with_projection`` to every series, falling back to the ``pooled`` model if ``fitted`` is null.

    Fallback labels are prefixed with 'pooled' so that they are scored separately. A series shorter than
    the warm-up is left-padded with the matching hours of its first day, or its mean if an hour is missing.
    """
    n_missing = F.greatest(WARM_UP_HOURS - F.col("n_points"), F.lit(0))
    padding = F.transform(
        F.array_repeat(array_mean("series_kwh"), n_missing),
        lambda mean, idx: F.coalesce(
            F.get("series_kwh", F.pmod(idx - n_missing, F.lit(SEASON_HOURS))), mean
        ),
    )
    padded = series.withColumns(
        {
            "series_kwh": F.when(
                n_missing > 0, F.concat(padding, "series_kwh")
            ).otherwise(F.col("series_kwh")),
            "fitted": F.coalesce("fitted", "pooled"),
            "model_source": F.coalesce("model_source", F.lit(POOLED)),
        }
    )
    label = F.concat_ws(
        " ", F.when(F.col("model_source") == POOLED, POOLED), "model_order"
    )
    return with_projection(padded, horizon).withColumn("model_order", label)


def mean_prediction() -> Column:
    """Return the mean of a projection's predictions, or null if it is empty."""
    return array_mean(
        F.transform("projection.mean", lambda mean: fast_round(clip_at_zero(mean), 9))
    )


def forecast_hours(projected: DataFrame) -> DataFrame:
    """Explode each projection into hourly rows starting after the series ends, keeping all input columns."""
    steps = projected.select(
        "*", F.posexplode_outer("projection.mean").alias("step", "mean")
    )
    # Filter out empty projections after the explode so that Spark doesn't evaluate the model twice.
    return steps.filter(F.isnotnull("step")).select(
        *projected.columns,
        hour_after(F.col("step") + 1).alias("hour_ts"),
        *prediction_columns(F.col("mean"), F.get("projection.standard_error", "step")),
    )


def has_enough_training_hours() -> Column:
    """Return whether a series' training hours cover the warm-up of a stored model."""
    return train_size() >= WARM_UP_HOURS


def with_holdout_scores(series: DataFrame) -> DataFrame:
    """Score each series' ``fitted`` model on the holdout set, forecasting from the training set only.

    The scores are null if there is no model or ``has_enough_training_hours`` is false.
    """
    means = forecast_series(F.col("train_kwh"), F.col("fitted"), F.col("n_test"))[
        "mean"
    ]
    with_errors = with_train_test_split(series).withColumn(
        "errors", holdout_errors(means)
    )
    scored = with_errors.withColumns(holdout_scores(F.col("errors"))).drop("errors")
    return scored.withColumns(
        {name: F.round(name, 9) for name in ("test_mae", "test_rmse")}
    )


def _with_seasonal_differences(series: DataFrame, least: int) -> DataFrame:
    """Add day-on-day differences as the array ``changes``, dropping series with fewer than ``least`` of them."""
    n_diffs = F.col("n_points") - SEASON_HOURS
    current, lagged = (
        F.slice("series_kwh", start, n_diffs) for start in (SEASON_HOURS + 1, 1)
    )
    return series.filter(n_diffs >= least).withColumn(
        "changes", F.zip_with(current, lagged, lambda a, b: a - b)
    )


def _multiply_elementwise(left: Column | str, right: Column | str) -> Column:
    return F.zip_with(left, right, lambda a, b: a * b)


def seasonal_naive(series: DataFrame, horizon: int = HORIZON_HOURS) -> DataFrame:
    """Forecast by repeating each series' last day. The prediction interval widens with each day ahead."""
    model = {
        "phi": F.lit(0.0),
        "sigma2": array_mean(_multiply_elementwise("changes", "changes")),
    }
    return _ar1_forecast(
        _with_seasonal_differences(series, least=1).withColumns(model), horizon
    ).drop("phi")


def seasonal_ar1(series: DataFrame, horizon: int = HORIZON_HOURS) -> DataFrame:
    """Repeat the last day and add the last seasonal difference, decayed hourly by the AR(1) coefficient ``phi``."""
    n_pairs = F.array_size("changes") - 1
    pairs = _with_seasonal_differences(series, least=2).withColumns(
        {
            "earlier": F.slice("changes", 1, n_pairs),
            "later": F.slice("changes", 2, n_pairs),
        }
    )
    sum_sq = array_sum(_multiply_elementwise("earlier", "earlier"))
    phi = F.when(
        sum_sq >= NO_VARIATION,
        array_sum(_multiply_elementwise("earlier", "later")) / sum_sq,
    ).otherwise(0.0)
    predicted = transform_with_scalar(
        "earlier", "phi", lambda diff, coefficient: coefficient * diff
    )
    sigma2 = array_mean(
        F.zip_with(
            "later",
            predicted,
            lambda actual, fitted: (actual - fitted) * (actual - fitted),
        )
    )
    return _ar1_forecast(
        pairs.withColumn("phi", phi).withColumn("sigma2", sigma2), horizon
    )


def _ar1_forecast(fits: DataFrame, horizon: int) -> DataFrame:
    """Compute the closed-form AR(1) forecast, accumulating decayed differences at the same hour of each day."""
    step = F.col("step_no")

    def impulse_response(max_lag: Column, min_lag: int) -> Column:
        lags = [max_lag - offset for offset in range(0, horizon, SEASON_HOURS)]
        return reduce(
            add,
            [F.when(lag >= min_lag, F.pow("phi", lag)).otherwise(0.0) for lag in lags],
        )

    steps = fits.withColumn("step_no", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    last_day_kwh = F.get(
        "series_kwh",
        F.col("n_points") - SEASON_HOURS + F.pmod(step - 1, F.lit(SEASON_HOURS)),
    )
    terms = steps.select(
        "meter_id",
        "forecast_date",
        "step_no",
        hour_after(step).alias("hour_ts"),
        "phi",
        (last_day_kwh + F.element_at("changes", -1) * impulse_response(step, 1)).alias(
            "mean"
        ),
        (F.col("sigma2") * F.pow(impulse_response(step - 1, 0), 2)).alias(
            "added_variance"
        ),
    )
    cumulative_window = Window.partitionBy("meter_id", "forecast_date").orderBy(
        "step_no"
    )
    forecasts = terms.withColumn(
        "standard_error", F.sqrt(F.sum("added_variance").over(cumulative_window))
    )
    predictions = prediction_columns(F.col("mean"), F.col("standard_error"))
    return forecasts.select("meter_id", "step_no", "hour_ts", "phi", *predictions)
