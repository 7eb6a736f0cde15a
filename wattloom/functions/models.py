"""Column expressions for a stored SARIMA model: ``struct<ar, ma, seasonal_ar, sigma2>``.

With B as the hourly backshift operator and w = (1 - B^24) y, the model is

    (1 - sum ar[i] B^i) (1 - sum seasonal_ar[j] B^(24 j)) w = (1 + sum ma[k] B^k) e

where the residual e has variance sigma2. The coefficient array lengths define the model order.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattloom.functions.numbers import column, is_finite
from wattloom.settings import LARGEST_ORDER, SEASON_HOURS

MODEL_FIELDS = ("ar", "ma", "seasonal_ar", "sigma2")
MODEL_TYPE = "struct<ar: array<double>, ma: array<double>, seasonal_ar: array<double>, sigma2: double>"


def residual_lags(p: int, seasonal_p: int) -> list[int]:
    """Return the lags of w used to compute a residual, starting with lag 0."""
    return [
        SEASON_HOURS * day + hour
        for day in range(seasonal_p + 1)
        for hour in range(p + 1)
    ]


def is_loadable(model: Column | str) -> Column:
    """Check that the model is complete, finite and of a supported order. Never returns null."""
    model = column(model)
    is_valid = is_finite(model["sigma2"]) & (model["sigma2"] >= 0)
    for coeffs, max_terms in zip(
        (model["ar"], model["ma"], model["seasonal_ar"]), LARGEST_ORDER
    ):
        is_valid &= (F.array_size(coeffs) <= max_terms) & F.forall(coeffs, is_finite)
    return F.coalesce(is_valid, F.lit(False))


def get_model_order(model: Column | str) -> tuple[Column, Column, Column]:
    """Return the model order as (p, q, seasonal p)."""
    model = column(model)
    return (
        F.array_size(model["ar"]),
        F.array_size(model["ma"]),
        F.array_size(model["seasonal_ar"]),
    )


def format_order(p: Column, q: Column) -> Column:
    """Format the non-seasonal order, e.g. '(2, 0, 1)'. Returns null if either input is null."""
    return F.concat(
        F.lit("("), p.cast("string"), F.lit(", 0, "), q.cast("string"), F.lit(")")
    )


def format_seasonal_order(seasonal_p: Column) -> Column:
    """Format the seasonal order, e.g. '(2, 1, 0, 24)'. Returns null if the input is null."""
    return F.concat(
        F.lit("("), seasonal_p.cast("string"), F.lit(f", 1, 0, {SEASON_HOURS})")
    )


def format_order_label(p: Column, q: Column, seasonal_p: Column) -> Column:
    """Format a label, e.g. 'SARIMA(2, 0, 1)x(2, 1, 0, 24)'. Returns null if any input is null."""
    return F.concat(
        F.lit("SARIMA"),
        format_order(p, q),
        F.lit("x"),
        format_seasonal_order(seasonal_p),
    )


def format_model_label(model: Column | str) -> Column:
    return format_order_label(*get_model_order(model))
