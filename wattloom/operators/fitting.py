"""Fit, score and select seasonal models for every series.

Series rows are already partitioned by meter, so no further shuffle is needed, except for
the pooled model, which merges a few dozen partial aggregates per task.
"""

import math
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.functions.estimation import fit_sarima, fit_from_moments
from wattloom.functions.evaluation import with_column_evaluated_once
from wattloom.functions.models import (
    MODEL_FIELDS,
    MODEL_TYPE,
    residual_lags,
    format_order_label,
)
from wattloom.functions.numbers import (
    array_mean,
    array_sum,
    finite_or_null,
    is_finite,
    clip_at_zero,
    percent,
)
from wattloom.operators.series import (
    NO_VARIATION,
    daily_change,
    explode_hours,
    train_size,
)
from wattloom.settings import (
    CANDIDATE_ORDERS,
    DEFAULT_ORDER,
    SEASON_HOURS,
    WARM_UP_HOURS,
    SarimaOrder,
)

# A fit needs a whole day of residuals.
MIN_RESIDUALS = SEASON_HOURS
# A mean below this threshold indicates a vacant meter, whose series can't be scaled for the pooled model.
MIN_MEAN_KWH = 1e-9

HOLDOUT_SCORES = ("test_mae", "test_rmse", "test_mape")


def _order_literal(order: SarimaOrder) -> Column:
    return F.struct(
        *[F.lit(size).alias(name) for name, size in order._asdict().items()]
    )


def _information_criteria(
    fit: Column, order: Column, n_residuals: Column
) -> dict[str, Column]:
    deviance = (
        n_residuals * (F.log(2 * math.pi * fit["model"]["sigma2"]) + 1)
        + fit["log_spread"]
    )
    n_parameters = order["p"] + order["q"] + order["seasonal_p"] + 1
    return {
        "log_likelihood": -deviance / 2,
        "aic": deviance + 2 * n_parameters,
        "bic": deviance + F.log(n_residuals) * n_parameters,
    }


def with_train_test_split(series: DataFrame) -> DataFrame:
    """Split each series into ``train_kwh`` and ``test_kwh``, with sizes ``n_train`` and ``n_test``."""
    with_sizes = series.withColumns(
        {"n_train": train_size(), "n_test": F.col("n_points") - train_size()}
    )
    return with_sizes.withColumns(
        {
            "train_kwh": F.slice("series_kwh", 1, F.col("n_train")),
            "test_kwh": F.slice("series_kwh", F.col("n_train") + 1, F.col("n_test")),
        }
    )


def holdout_errors(means: Column) -> Column:
    """Compute absolute errors against ``test_kwh`` after clipping the forecast means at zero."""
    return F.zip_with(
        "test_kwh", means, lambda kwh, mean: F.abs(kwh - clip_at_zero(mean))
    )


def holdout_scores(errors: Column) -> dict[str, Column]:
    """Compute MAE, RMSE and MAPE from ``holdout_errors``, or null if the forecast is missing or diverged."""
    sum_of_squares = F.aggregate(
        errors, F.lit(0.0), lambda acc, error: acc + error * error
    )
    relative_errors = F.zip_with(
        errors,
        "test_kwh",
        lambda error, kwh: F.when(kwh > 0, error / kwh).otherwise(0.0),
    )
    n_positive = F.array_size(F.filter("test_kwh", lambda kwh: kwh > 0))
    return {
        "test_mae": finite_or_null(array_mean(errors)),
        "test_rmse": finite_or_null(F.sqrt(F.try_divide(sum_of_squares, "n_test"))),
        "test_mape": finite_or_null(percent(array_sum(relative_errors), n_positive)),
    }


def with_candidates(series: DataFrame, exact: bool = False) -> DataFrame:
    """Add ``candidates``: each order fitted on the training set and scored on the holdout set.

    By default, fits use least squares after a common warm-up. With ``exact`` they maximise the
    state-space likelihood with diffuse initialisation, where each model skips one hour per state.
    Ranking AICs over different hours would depend on the unit of energy, so ``common_aic`` is always
    computed over the hours that all candidates share. A failed fit keeps its position in the array,
    with an error message and null results.
    """
    n_states = [
        SEASON_HOURS + max(order.p + SEASON_HOURS * order.seasonal_p, order.q + 1)
        for order in CANDIDATE_ORDERS
    ]
    common_warm_up = F.greatest(
        F.lit(min(n_states)),
        *[
            F.when(F.col("n_train") >= burn_in + MIN_RESIDUALS, burn_in)
            for burn_in in n_states
        ],
    )
    fits, trials = {}, []
    for idx, (order, burn_in) in enumerate(zip(CANDIDATE_ORDERS, n_states), start=1):
        warm_up = F.lit(burn_in if exact else WARM_UP_HOURS)
        order_lit = _order_literal(order)
        fit_col = f"fit_{idx}"
        fits[fit_col] = fit_sarima(
            F.col("train_kwh"), order_lit, warm_up, F.col("n_test"), exact
        )
        common_col, common_start = fit_col, warm_up
        if exact:
            common_col = f"common_{fit_col}"
            common_start = F.greatest(warm_up, common_warm_up)
            fits[common_col] = fit_sarima(
                F.col("train_kwh"), order_lit, common_start, F.lit(0), exact
            )
        trials.append(
            F.struct(
                F.lit(idx).alias("candidate_idx"),
                order_lit.alias("order"),
                F.greatest(F.col("n_train") - warm_up, F.lit(0)).alias("n_residuals"),
                F.col(fit_col).alias("fit"),
                _information_criteria(
                    F.col(common_col), order_lit, F.col("n_train") - common_start
                )["aic"].alias("common_aic"),
                holdout_errors(F.col(fit_col)["means"]).alias("errors"),
            )
        )
    fitted = (
        with_train_test_split(series)
        .withColumns(fits)
        .withColumn("trials", F.array(*trials))
    )
    return with_column_evaluated_once(
        fitted, "candidates", F.transform("trials", _evaluate_candidate)
    ).drop("trials", *fits)


def _evaluate_candidate(trial: Column) -> Column:
    model = trial["fit"]["model"]
    order = trial["order"]
    error = (
        F.when(
            trial["n_residuals"] < MIN_RESIDUALS,
            f"fewer than {MIN_RESIDUALS} hours after the warm-up",
        )
        .when(~is_finite(model["sigma2"]), "the estimation found no finite solution")
        .when(model["sigma2"] < NO_VARIATION, "the series has no variation to model")
    )
    results = (
        {name: model[name] for name in MODEL_FIELDS}
        | _information_criteria(trial["fit"], order, trial["n_residuals"])
        | {"common_aic": trial["common_aic"]}
        | holdout_scores(trial["errors"])
    )
    succeeded = F.isnull(error)
    return F.struct(
        trial["candidate_idx"].alias("candidate_idx"),
        *[order[name].alias(name) for name in SarimaOrder._fields],
        trial["n_residuals"].alias("n_residuals"),
        F.when(succeeded, "success").otherwise("failed").alias("fit_status"),
        F.coalesce(error, F.lit("")).alias("error_text"),
        *[F.when(succeeded, result).alias(name) for name, result in results.items()],
    )


def rank_candidates(candidates: str, criterion: str = "aic") -> Column:
    """Return eligible candidates, best first, sorted by ``criterion``, ``candidate_idx`` and array position."""

    def build_sort_key(entry: Column, position: Column) -> Column:
        is_eligible = (entry["fit_status"] == "success") & is_finite(entry[criterion])
        key = F.struct(
            entry[criterion],
            entry["candidate_idx"],
            position.alias("position"),
            entry.alias("entry"),
        )
        return F.when(is_eligible & F.isnotnull(entry["candidate_idx"]), key)

    return F.sort_array(F.array_compact(F.transform(candidates, build_sort_key)))[
        "entry"
    ]


def candidate_results(series: DataFrame) -> DataFrame:
    """Return one row per series and least-squares candidate."""
    rows = with_candidates(series).select(
        "meter_id", "n_train", F.inline_outer("candidates")
    )
    metadata_columns = (
        "meter_id",
        "candidate_idx",
        "n_train",
        "fit_status",
        "error_text",
    )
    return rows.select(*metadata_columns, *MODEL_FIELDS, "aic", "bic", *HOLDOUT_SCORES)


def rank_by_likelihood(series: DataFrame) -> DataFrame:
    """Return one ranked row per series and maximum-likelihood candidate. Training registers ``common_aic_rank`` 1."""

    def rank_by(criterion: str) -> Column:
        rank = F.array_position(f"by_{criterion}", F.col("candidate_idx")).cast("int")
        return F.when(rank > 0, rank).alias(f"{criterion}_rank")

    rankings = {
        f"by_{name}": rank_candidates("candidates", name)["candidate_idx"]
        for name in ("aic", "common_aic")
    }
    ranked = with_candidates(series, exact=True).withColumns(rankings)
    rows = ranked.select("meter_id", "n_train", *rankings, F.inline_outer("candidates"))
    return rows.select(
        "meter_id",
        "candidate_idx",
        format_order_label(*map(F.col, SarimaOrder._fields)).alias("model_order"),
        "n_train",
        "n_residuals",
        "fit_status",
        "error_text",
        *MODEL_FIELDS,
        "log_likelihood",
        "aic",
        "bic",
        rank_by("aic"),
        *HOLDOUT_SCORES,
        "common_aic",
        rank_by("common_aic"),
    )


def with_trained_model(series: DataFrame, exact: bool = False) -> DataFrame:
    """Add ``candidates``, select the best as ``winner``, and refit its order on the full series.

    The refit adds ``fitted``, ``aic`` and ``bic``, which are null if no candidate succeeded.
    """
    with_best_candidate = with_column_evaluated_once(
        with_candidates(series, exact),
        "winner",
        F.get(rank_candidates("candidates", "common_aic"), 0),
    )
    best_candidate = F.col("winner")
    fit = F.col("refit")
    order = F.struct(
        *[
            F.coalesce(best_candidate[name], F.lit(0)).alias(name)
            for name in SarimaOrder._fields
        ]
    )
    # If no candidate succeeded, the warm-up spans the full series so that nothing is fitted.
    warm_up = F.coalesce(F.col("n_train") - best_candidate["n_residuals"], "n_points")
    results = {"fitted": fit["model"]} | _information_criteria(
        fit, order, F.col("n_points") - warm_up
    )
    succeeded = is_finite(fit["model"]["sigma2"])
    return (
        with_best_candidate.withColumn(
            "refit", fit_sarima(F.col("series_kwh"), order, warm_up, F.lit(0), exact)
        )
        .withColumns(
            {name: F.when(succeeded, result) for name, result in results.items()}
        )
        .drop("refit")
    )


def _flatten_coefficients(model: Column) -> list[Column]:
    return [
        F.get(model[field], position).alias(f"{prefix}{position + 1}")
        for field, prefix, size in (
            ("ar", "ar", DEFAULT_ORDER.p),
            ("seasonal_ar", "sar", DEFAULT_ORDER.seasonal_p),
        )
        for position in range(size)
    ]


def fit_default_order(series: DataFrame) -> DataFrame:
    """Fit the default order on each full series. A perfect fit has zero variance and null coefficients."""
    fit = fit_sarima(
        F.col("series_kwh"),
        _order_literal(DEFAULT_ORDER),
        F.lit(WARM_UP_HOURS),
        steps=F.lit(0),
    )
    fits = series.filter(F.col("n_points") >= WARM_UP_HOURS + MIN_RESIDUALS).withColumn(
        "model", fit["model"]
    )
    has_variance = F.col("model.sigma2") >= NO_VARIATION
    return fits.select(
        "meter_id",
        (F.col("n_points") - WARM_UP_HOURS).alias("n_residuals"),
        *_flatten_coefficients(F.when(has_variance, F.col("model"))),
        F.when(has_variance, F.col("model.sigma2")).otherwise(0.0).alias("sigma2"),
    )


def fit_pooled(series: DataFrame) -> DataFrame:
    """Fit one default-order model across all meters, scaling each series by its mean for equal weighting."""
    return _pooled_fit(series).select(
        "n_meters", "n_residuals", *_flatten_coefficients(F.col("fit")), "fit.sigma2"
    )


def with_pooled_model(series: DataFrame) -> DataFrame:
    """Add ``pooled``: the fleet-wide model, with its variance rescaled by each series' squared mean.

    If no meter has enough data, fall back to seasonal naive, with the series mean as standard deviation.
    """
    fit = F.col("pooled")
    mean_kwh = array_mean("series_kwh")
    ar, seasonal_ar = (
        F.coalesce(fit[field], F.array()) for field in ("ar", "seasonal_ar")
    )
    model = F.struct(
        ar,
        F.array(),
        seasonal_ar,
        F.coalesce(fit["sigma2"], F.lit(1.0)) * F.pow(mean_kwh, 2),
    )
    fitted = series.withColumn("pooled", _pooled_fit(series).select("fit").scalar())
    return fitted.withColumn("pooled", model.cast(MODEL_TYPE))


def _pooled_fit(series: DataFrame) -> DataFrame:
    """Return a single row with the fleet-wide ``fit``, which is null if there are no active meters.

    The mean cross-products of the lags are sufficient statistics, so a single aggregation scans
    the data once and the solver iterates only over those moments.
    """
    lags = residual_lags(DEFAULT_ORDER.p, DEFAULT_ORDER.seasonal_p)
    active = with_column_evaluated_once(
        series, "mean_kwh", array_mean("series_kwh")
    ).filter(F.col("mean_kwh") > MIN_MEAN_KWH)
    hours = explode_hours(active).filter(F.col("position") >= WARM_UP_HOURS)
    scaled = hours.select(
        "position",
        *[(daily_change(lag) / F.col("mean_kwh")).alias(f"w{lag}") for lag in lags],
    )
    fleet_stats = scaled.agg(
        F.count_if(F.col("position") == WARM_UP_HOURS).alias("n_meters"),
        F.count("*").alias("n_residuals"),
        *[
            F.expr(f"avg(w{a} * w{b}) AS m{a}_{b}")
            for a, b in combinations_with_replacement(lags, 2)
        ],
    )
    has_data = F.col("n_meters") > 0
    moments = F.when(
        has_data, F.array(*[f"m{min(a, b)}_{max(a, b)}" for a in lags for b in lags])
    )
    return fleet_stats.withColumn(
        "fit", F.when(has_data, fit_from_moments(moments, DEFAULT_ORDER))
    )
