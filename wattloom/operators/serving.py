"""Queries for the forecast service and dashboard. All forecast versions are retained; the latest is served."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattloom.functions.clock import (
    floor_hour,
    format_hour,
    in_period,
    midnight,
    utc_day,
)
from wattloom.functions.numbers import finite_or_null, fast_round
from wattloom.operators.scoring import get_actuals
from wattloom.operators.skew import keep_latest
from wattloom.sources.catalog import BREACHES, FORECASTS

VALUES = ("predicted_kwh", "lower_kwh", "upper_kwh")
VIEW_DAYS = 3


def get_latest_predictions(forecasts: DataFrame) -> DataFrame:
    """Return the latest prediction per meter and hour, replacing NaN and infinities with null."""
    # forecast_date is unique per meter and hour, so all three values come from the same row.
    latest_values = [
        F.max_by(finite_or_null(name), "forecast_date").alias(name) for name in VALUES
    ]
    return forecasts.groupBy("meter_id", "hour_ts").agg(
        F.max("forecast_date").alias("forecast_date"), *latest_values
    )


def get_revisions(forecasts: DataFrame) -> DataFrame:
    """Return the latest row per meter and hour, with its version count and previous prediction."""
    # Window partitions are small: about 12 versions per meter and hour at the usual cadence and horizon.
    version_window = Window.partitionBy("meter_id", "hour_ts").orderBy("forecast_date")
    versions = forecasts.withColumns(
        {name: finite_or_null(name) for name in VALUES}
    ).withColumns(
        {
            "n_issues": F.row_number().over(version_window),
            "previous_kwh": F.lag("predicted_kwh").over(version_window),
            "next_issue": F.lead("forecast_date").over(version_window),
        }
    )
    return versions.filter(F.isnull("next_issue")).drop("next_issue")


def to_forecast_rows(batch: DataFrame, run_time: datetime) -> DataFrame:
    """Convert a prediction batch to the forecast schema, keeping the last row per meter and hour."""
    deduplicated = keep_latest(batch, ["meter_id", "hour_ts"], ["batch_row_id"])
    return deduplicated.withColumn("forecast_date", F.lit(floor_hour(run_time))).select(
        *FORECASTS.columns
    )


def filter_by_days(forecasts: DataFrame, first_day: date, n_days: int) -> DataFrame:
    """Filter forecasts to the ``n_days`` days starting on ``first_day``."""
    if first_day is None:
        raise ValueError("a start day is required")
    return forecasts.filter(
        in_period(
            "hour_ts", midnight(first_day), midnight(first_day + timedelta(days=n_days))
        )
    )


def day_answers(forecasts: DataFrame) -> DataFrame:
    """Build the service response per meter and day: a sorted array of up to 24 hourly predictions."""
    return (
        get_latest_predictions(forecasts)
        .groupBy("meter_id", utc_day("hour_ts").alias("forecast_day"))
        .agg(
            F.count("*").cast("int").alias("n_hours"),
            F.sort_array(F.collect_list(F.struct("hour_ts", *VALUES))).alias(
                "predictions"
            ),
        )
    )


def view_table(
    forecasts: DataFrame, first_day: date, n_days: int = VIEW_DAYS
) -> DataFrame:
    """Build the dashboard's hourly table, with row numbers and display times like 'Sun 16 05:00'."""
    return get_latest_predictions(filter_by_days(forecasts, first_day, n_days)).select(
        "meter_id",
        "hour_ts",
        F.row_number()
        .over(Window.partitionBy("meter_id").orderBy("hour_ts"))
        .alias("row_no"),
        format_hour("hour_ts", "EEE dd ", ":00").alias("display_time"),
        *VALUES,
    )


def view_figures(
    forecasts: DataFrame, first_day: date, n_days: int = VIEW_DAYS
) -> DataFrame:
    """Compute the dashboard metrics per meter: total, maximum, minimum and mean predicted consumption."""
    hourly = get_latest_predictions(
        filter_by_days(forecasts, first_day, n_days)
    ).withColumn("day", utc_day("hour_ts"))
    peak_sort_key = F.when(
        F.isnotnull("predicted_kwh"), F.struct(-F.col("predicted_kwh"), "hour_ts")
    )
    has_day = [
        F.bool_or(F.col("day") == day).cast("int")
        for day in _date_range(first_day, n_days)
    ]
    return hourly.groupBy("meter_id").agg(
        F.count("*").cast("int").alias("n_hours"),
        sum(has_day).alias("n_days"),
        F.coalesce(F.sum("predicted_kwh"), F.lit(0.0)).alias("total_kwh"),
        F.max("predicted_kwh").alias("peak_kwh"),
        F.min("predicted_kwh").alias("trough_kwh"),
        F.avg("predicted_kwh").alias("mean_kwh"),
        F.min_by("hour_ts", peak_sort_key).alias("peak_hour"),
    )


def find_missing_days(
    forecasts: DataFrame, gold: DataFrame, first_day: date, n_days: int = VIEW_DAYS
) -> DataFrame:
    """Return the days in the date range that have no forecast rows, for every meter in either table."""
    forecast_days = filter_by_days(forecasts, first_day, n_days).select(
        "meter_id", utc_day("hour_ts").alias("day")
    )
    meter_ids = gold.select("meter_id").union(forecasts.select("meter_id"))
    missing_days = [
        F.when(F.count_if(F.col("day") == day) == 0, F.lit(day))
        for day in _date_range(first_day, n_days)
    ]
    missing_by_meter = (
        forecast_days.unionByName(meter_ids, allowMissingColumns=True)
        .groupBy("meter_id")
        .agg(
            F.array(*missing_days).alias("days"),
            (F.count("day") == 0).alias("all_missing"),
        )
    )
    exploded = missing_by_meter.select(
        "meter_id", F.explode("days").alias("forecast_day"), "all_missing"
    )
    return exploded.filter(F.isnotnull("forecast_day"))


def _date_range(first_day: date, n_days: int) -> list[date]:
    return [first_day + timedelta(days=offset) for offset in range(n_days)]


def fleet_totals(forecasts: DataFrame, gold: DataFrame) -> DataFrame:
    """Sum predicted fleet load per hour, and actual load for meters with both a prediction and an actual."""
    predictions = get_latest_predictions(forecasts).filter(F.isnotnull("predicted_kwh"))
    joined = predictions.join(
        get_actuals(gold, forecasts, "hour_ts"), ["meter_id", "hour_ts"], "left"
    )
    return joined.groupBy("hour_ts").agg(
        F.count("*").alias("n_meters"),
        F.sum("predicted_kwh").alias("predicted_kwh"),
        F.count("actual_kwh").alias("n_measured"),
        F.sum("actual_kwh").alias("actual_kwh"),
        F.sum(F.when(F.isnotnull("actual_kwh"), F.col("predicted_kwh"))).alias(
            "measured_predicted_kwh"
        ),
    )


def interval_breaches(counter_ranges: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Return the hours whose actual consumption is outside the latest prediction interval."""
    actuals = counter_ranges.groupBy("meter_id", "hour_ts").agg(
        fast_round(F.sum(F.col("index_kwh") - F.col("start_kwh")), 6).alias(
            "actual_kwh"
        )
    )
    intervals = get_latest_predictions(forecasts).dropna(
        subset=["lower_kwh", "upper_kwh"]
    )
    actual_kwh = F.col("actual_kwh")
    breach = F.when(actual_kwh < F.col("lower_kwh"), "below").when(
        actual_kwh > F.col("upper_kwh"), "above"
    )
    joined = actuals.join(intervals, ["meter_id", "hour_ts"]).withColumn(
        "breach", breach
    )
    return joined.filter(F.isnotnull("breach")).select(*BREACHES.columns)
