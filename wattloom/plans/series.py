"""Queries for each preprocessing step from gold to model input, covering the 21 days before ``run_time``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wattloom.operators import series
from wattloom.plans import GOLD_END
from wattloom.sources.snapshot import read_recent_gold


def series_hourly_window(
    spark: SparkSession, data_dir: str, run_time: datetime = GOLD_END
) -> DataFrame:
    """Return each meter's observed hourly consumption, summed across tiers."""
    return series.get_recent_hours(
        read_recent_gold(spark, data_dir, run_time), run_time
    )


def series_missing_hours(
    spark: SparkSession, data_dir: str, run_time: datetime = GOLD_END
) -> DataFrame:
    """Return each meter's missing-hour count, gap count and longest gap."""
    return series.gap_report(series_hourly_window(spark, data_dir, run_time))


def series_interpolated(
    spark: SparkSession, data_dir: str, run_time: datetime = GOLD_END
) -> DataFrame:
    """Interpolate gaps in each meter's hourly series and clip negative values to zero."""
    return series.fill_gaps(series_hourly_window(spark, data_dir, run_time)).drop(
        "observed_kwh"
    )


def series_outlier_caps(
    spark: SparkSession, data_dir: str, run_time: datetime = GOLD_END
) -> DataFrame:
    """Return each meter's quartiles, outlier cap and total energy above the cap."""
    return series.cap_report(
        series.prepare(read_recent_gold(spark, data_dir, run_time), run_time)
    )


def series_prepared(
    spark: SparkSession, data_dir: str, run_time: datetime = GOLD_END
) -> DataFrame:
    """Return the model input series: one non-negative value per hour, with gaps filled and outliers capped."""
    return series.prepared_hours(
        series.prepare(read_recent_gold(spark, data_dir, run_time), run_time)
    )


def series_train_test_split(
    spark: SparkSession, data_dir: str, run_time: datetime = GOLD_END
) -> DataFrame:
    """Label the first 70% of each prepared series as training data and the rest as test data."""
    return series.train_test_split(
        series.prepare(read_recent_gold(spark, data_dir, run_time), run_time)
    )


def series_summary_stats(
    spark: SparkSession, data_dir: str, run_time: datetime = GOLD_END
) -> DataFrame:
    """Compute the mean, min, max, and population and sample standard deviations of each prepared series."""
    stats = series.with_statistics(
        series.prepare(read_recent_gold(spark, data_dir, run_time), run_time)
    )
    return stats.select(
        "meter_id",
        "n_points",
        "mean_kwh",
        "min_kwh",
        "max_kwh",
        "std_population",
        "std_sample",
    )


def series_seasonal_difference(
    spark: SparkSession, data_dir: str, run_time: datetime = GOLD_END
) -> DataFrame:
    """Apply 24-hour differencing to each prepared series to remove daily seasonality."""
    return series.seasonal_difference(
        series.prepare(read_recent_gold(spark, data_dir, run_time), run_time)
    )


def series_autocorrelation(
    spark: SparkSession, data_dir: str, run_time: datetime = GOLD_END
) -> DataFrame:
    """Compute each series' autocorrelation at lags up to 48 hours to validate the lags the models use."""
    return series.autocorrelation(
        series.prepare(read_recent_gold(spark, data_dir, run_time), run_time)
    )
