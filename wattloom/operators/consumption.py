"""Cleanup and rollups of hourly consumption (gold layer)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattloom.functions.clock import hour_bit, hour_of_day, utc_day
from wattloom.functions.numbers import finite_or_null, is_finite, percent, fast_round
from wattloom.operators.counters import GOLD_KEY
from wattloom.operators.quantiles import sketch_quantiles
from wattloom.operators.skew import broadcast_if_small

TIER_LABELS = ("colour", "tariff_period")


def hourly_totals(gold: DataFrame, *extra_keys: str) -> DataFrame:
    """Sum consumption across tiers per meter and hour; ``n_rows`` counts the values summed.

    Rounding to six decimals removes floating-point differences caused by summation order, so that
    equal totals compare as equal downstream.
    """
    grouped = gold.filter(is_finite("consumption_kwh")).groupBy(
        "meter_id", "hour_ts", *extra_keys
    )
    return grouped.agg(
        fast_round(F.sum("consumption_kwh"), 6).alias("consumption_kwh"),
        F.count("*").alias("n_rows"),
    )


def deduplicate_gold(gold: DataFrame) -> DataFrame:
    """Deduplicate to one row per gold key, with the original row count in ``n_copies``.

    A refresh that ends mid-hour leaves a partial duplicate of that hour, so the maximum value is the correct one.
    """
    values = F.struct(
        *[finite_or_null(name).alias(name) for name in ("consumption_kwh", "index_kwh")]
    )
    # Group by hour first: Spark uses a sort aggregate here, and gold is already nearly sorted by time.
    grouped = gold.groupBy("hour_ts", "meter_id", "tier_num", *TIER_LABELS)
    grouped = grouped.agg(
        F.max(values).alias("fullest"), F.count("*").alias("n_copies")
    )
    return grouped.select(*GOLD_KEY, "fullest.*", "n_copies")


def with_tier_label(df: DataFrame, tiers: DataFrame) -> DataFrame:
    """Add ``tier_label``, the colour and period of the row's tier; null if the tier is unknown."""
    # Several metrics may map to one tier, so deduplicate the lookup to avoid join fan-out.
    labels = tiers.groupBy("tier_num").agg(
        F.min(F.struct(*TIER_LABELS)).alias("tier_label")
    )
    return df.join(broadcast_if_small(labels), "tier_num", "left")


def daily_by_tariff(gold: DataFrame, tiers: DataFrame) -> DataFrame:
    """Aggregate daily consumption by tariff colour and period. Labels come from ``tiers``, not from ``gold``."""
    by_tier = (
        gold.filter(is_finite("consumption_kwh"))
        .groupBy("meter_id", utc_day("hour_ts").alias("usage_day"), "tier_num")
        .agg(
            F.bit_or(hour_bit("hour_ts")).alias("hours"),
            F.sum("consumption_kwh").alias("consumption_kwh"),
        )
    )
    labels = [
        F.coalesce(f"tier_label.{name}", F.lit("unknown")).alias(name)
        for name in TIER_LABELS
    ]
    # Repartition by meter and day so that this aggregation and the daily total window share one shuffle.
    daily = (
        with_tier_label(by_tier, tiers)
        .repartition("meter_id", "usage_day")
        .groupBy("meter_id", "usage_day", *labels)
        .agg(
            F.bit_count(F.bit_or("hours")).alias("n_hours"),
            F.sum("consumption_kwh").alias("consumption_kwh"),
        )
    )
    daily = daily.withColumn(
        "day_kwh",
        F.sum("consumption_kwh").over(Window.partitionBy("meter_id", "usage_day")),
    )
    consumption = fast_round("consumption_kwh", 6)
    output_columns = {
        "consumption_kwh": consumption,
        "share_pct": percent(consumption, fast_round("day_kwh", 6)),
    }
    return daily.withColumns(output_columns).drop("day_kwh")


def fleet_load(totals: DataFrame) -> DataFrame:
    """Aggregate hourly load across all meters and identify each hour's top consumer."""
    sort_key = F.struct(-F.col("consumption_kwh"), "meter_id")
    return totals.groupBy("hour_ts").agg(
        F.count("*").alias("n_meters"),
        F.sum("consumption_kwh").alias("total_kwh"),
        F.avg("consumption_kwh").alias("mean_kwh"),
        F.max("consumption_kwh").alias("max_kwh"),
        F.min_by("meter_id", sort_key).alias("top_meter_id"),
    )


def load_profile(totals: DataFrame) -> DataFrame:
    """Estimate the quartiles and 99th percentile of hourly consumption for each hour of the day."""
    quantiles = {"q1_kwh": 0.25, "median_kwh": 0.5, "q3_kwh": 0.75, "p99_kwh": 0.99}
    hourly = totals.withColumn("hour_of_day", hour_of_day("hour_ts"))
    return sketch_quantiles(
        hourly, ["hour_of_day"], "consumption_kwh", quantiles, count_as="n_values"
    )
