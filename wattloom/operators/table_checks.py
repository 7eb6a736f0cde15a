"""Validate stored tables against their data contracts. Errors fail validation; warnings do not."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.functions.clock import hours_between
from wattloom.functions.numbers import finite_or_null, is_finite
from wattloom.operators.consumption import TIER_LABELS, with_tier_label
from wattloom.operators.serving import VALUES

ERROR, WARNING = "error", "warning"

GOLD_CHECKS = {
    "missing_value": ERROR,
    "negative_consumption": ERROR,
    "repeated_key": ERROR,
    "unknown_tier": ERROR,
    "wrong_label": WARNING,
}


def gold_findings(gold: DataFrame, tiers: DataFrame) -> DataFrame:
    """Count violations per meter, hour, tier and check in a single pass over the gold table."""
    violation_exprs = {
        "missing_value": F.count_if(
            ~(is_finite("consumption_kwh") & is_finite("index_kwh"))
        ),
        "negative_consumption": F.count_if(finite_or_null("consumption_kwh") < 0),
        "repeated_key": F.count("*") - 1,
        "unknown_tier": F.count_if(F.isnull("tier_label")),
        "wrong_label": F.count_if(F.struct(*TIER_LABELS) != F.col("tier_label")),
    }
    keys = ["meter_id", "hour_ts", "tier_num"]
    counts = with_tier_label(gold, tiers).groupBy(*keys)
    counts = counts.agg(*[expr.alias(check) for check, expr in violation_exprs.items()])
    findings = [
        F.struct(
            F.lit(check).alias("check_name"),
            F.lit(severity).alias("severity"),
            F.col(check).alias("n_rows"),
        )
        for check, severity in GOLD_CHECKS.items()
    ]
    violations = counts.filter(F.greatest(*GOLD_CHECKS) > 0)
    return violations.select(*keys, F.inline(F.array(*findings))).filter(
        F.col("n_rows") > 0
    )


def validate_forecast_batch(batch: DataFrame) -> DataFrame:
    """Validate each meter's predictions before saving. For duplicate hours, only the last row is checked."""
    deduplicated = batch.groupBy("meter_id", "hour_ts").agg(
        (F.count("*") - 1).alias("n_superseded"),
        *[F.max_by(name, "batch_row_id").alias(name) for name in VALUES],
    )
    has_non_finite = F.greatest(
        *[F.isnotnull(name) & ~is_finite(name) for name in VALUES]
    )
    count_exprs = {
        "n_hours": F.count("*"),
        "n_superseded": F.sum("n_superseded"),
        "n_null": F.count_if(F.isnull("predicted_kwh")),
        "n_negative": F.count_if(finite_or_null("predicted_kwh") < 0),
        "n_not_finite": F.count_if(has_non_finite),
        "n_crossed": F.count_if(
            finite_or_null("lower_kwh") > finite_or_null("upper_kwh")
        ),
        "n_gap_hours": hours_between(F.min("hour_ts"), F.max("hour_ts"))
        + 1
        - F.count("*"),
    }
    counts = deduplicated.groupBy("meter_id").agg(
        *[expr.cast("int").alias(name) for name, expr in count_exprs.items()]
    )
    return counts.withColumn("passed", F.col("n_null") + F.col("n_negative") == 0)
