"""Derive consumption from cumulative counter readings (silver) and measure what hourly aggregation misses."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattloom.functions.clock import epoch_hour, utc_day, utc_hour
from wattloom.functions.numbers import finite_or_null, is_finite, percent, fast_round
from wattloom.operators.skew import with_neighbours
from wattloom.settings import LATE_AFTER

GOLD_KEY = ("meter_id", "hour_ts", "colour", "tariff_period", "tier_num")


def is_late() -> Column:
    """Return whether a reading was stored after the last refresh of its hour."""
    deadline = F.timestamp_seconds(
        epoch_hour("reading_ts") * 3600 + int(LATE_AFTER.total_seconds())
    )
    return F.col("stored_at") > deadline


def consumption_aggregates() -> list[Column]:
    """Return aggregate expressions for the range, maximum and count of finite counter readings."""
    counter = finite_or_null("energy_kwh")
    return [
        (F.max(counter) - F.min(counter)).alias("consumption_kwh"),
        F.max(counter).alias("index_kwh"),
        F.count(counter).alias("n_readings"),
    ]


def hourly_consumption(readings: DataFrame) -> DataFrame:
    """Aggregate readings into gold rows, with consumption as the counter's max minus min per tier and hour."""
    readings_with_hour = readings.withColumn("hour_ts", utc_hour("reading_ts"))
    return readings_with_hour.groupBy(*GOLD_KEY).agg(*consumption_aggregates())


def to_counter_ranges(readings: DataFrame) -> DataFrame:
    """Convert each reading to a single-point counter range that can be merged with others in its hour."""
    counter = finite_or_null("energy_kwh")
    return readings.withColumns(
        {"hour_ts": utc_hour("reading_ts"), "start_kwh": counter, "index_kwh": counter}
    )


def hourly_deltas(readings: DataFrame) -> DataFrame:
    """Compute consumption as the counter delta since the previous reported hour, or null after a reset."""
    hourly_max = (
        readings.filter(is_finite("energy_kwh"))
        .groupBy("meter_id", "tier_num", utc_hour("reading_ts").alias("hour_ts"))
        .agg(F.max("energy_kwh").alias("index_kwh"))
    )
    # Rows are already aggregated by hour, so a meter's reporting frequency can't skew this window.
    window = Window.partitionBy("meter_id", "tier_num").orderBy("hour_ts")
    delta = F.col("index_kwh") - F.lag("index_kwh").over(window)
    return hourly_max.select(
        "meter_id",
        "tier_num",
        "hour_ts",
        F.lag("hour_ts").over(window).alias("previous_hour"),
        "index_kwh",
        F.when(delta >= 0, delta).alias("consumption_kwh"),
        F.coalesce(delta < 0, F.lit(False)).alias("is_reset"),
    )


def _with_adjacent_readings(readings: DataFrame) -> DataFrame:
    valid_readings = readings.filter(is_finite("energy_kwh")).select(
        "meter_id", "tier_num", "reading_ts", "energy_kwh"
    )
    return with_neighbours(valid_readings, ["meter_id", "tier_num"], ["reading_ts"])


def energy_between_hours(readings: DataFrame) -> DataFrame:
    """Split counter increases into within-hour and cross-hour totals per meter and day."""
    reading_pairs = _with_adjacent_readings(readings).filter(
        F.isnotnull("previous.reading_ts")
    )
    delta = F.col("energy_kwh") - F.col("previous.energy_kwh")
    is_same_hour = epoch_hour("reading_ts") == epoch_hour("previous.reading_ts")
    daily_totals = reading_pairs.groupBy(
        "meter_id", utc_day("reading_ts").alias("reading_day")
    ).agg(
        F.count("*").alias("n_steps"),
        F.count_if(delta < 0).alias("n_falls"),
        F.sum(F.when((delta > 0) & is_same_hour, delta).otherwise(0.0)).alias(
            "within_kwh"
        ),
        F.sum(F.when((delta > 0) & ~is_same_hour, delta).otherwise(0.0)).alias(
            "across_kwh"
        ),
    )
    return daily_totals.withColumn(
        "lost_pct", percent("across_kwh", F.col("within_kwh") + F.col("across_kwh"))
    )


def find_counter_decreases(readings: DataFrame) -> DataFrame:
    """Find readings lower than the previous one. Recovery at the next reading indicates a glitch, not a reset."""
    decreases = _with_adjacent_readings(readings).filter(
        F.col("energy_kwh") < F.col("previous.energy_kwh")
    )
    return decreases.select(
        "meter_id",
        "tier_num",
        "reading_ts",
        "energy_kwh",
        F.col("previous.reading_ts").alias("previous_ts"),
        F.col("previous.energy_kwh").alias("previous_kwh"),
        (F.col("following.energy_kwh") >= F.col("previous.energy_kwh")).alias(
            "recovered"
        ),
    )


def find_late_hours(readings: DataFrame) -> DataFrame:
    """Find hours and tiers with late-arriving readings, and the consumption missing from gold as a result."""
    is_late_reading = is_late()
    on_time_kwh = F.when(~is_late_reading, F.col("energy_kwh"))
    hourly_stats = (
        readings.filter(is_finite("energy_kwh"))
        .groupBy("meter_id", utc_hour("reading_ts").alias("hour_ts"), "tier_num")
        .agg(
            F.count_if(is_late_reading).alias("n_late"),
            F.count(on_time_kwh).alias("n_on_time"),
            (F.max("energy_kwh") - F.min("energy_kwh")).alias("full_kwh"),
            (F.max(on_time_kwh) - F.min(on_time_kwh)).alias("on_time_kwh"),
        )
    )
    missed_kwh = F.col("full_kwh") - F.coalesce("on_time_kwh", F.lit(0.0))
    return hourly_stats.filter(F.col("n_late") > 0).withColumn(
        "missed_kwh", fast_round(missed_kwh, 6)
    )
