"""Detect consumption drift by comparing the current window with the preceding reference window.

A *samples* row holds the two windows' values as the arrays ``series_kwh`` and ``reference_kwh``.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.functions.clock import add_hours, explode_hours, floor_hour, in_period
from wattloom.functions.evaluation import with_column_evaluated_once, with_rank
from wattloom.functions.kolmogorov import exact_pvalue, limit_pvalue
from wattloom.functions.numbers import finite_or_null, fast_round
from wattloom.operators import series
from wattloom.operators.consumption import hourly_totals
from wattloom.operators.quantiles import SKETCH_ACCURACY
from wattloom.operators.skew import with_running_max
from wattloom.settings import DRIFT_SIGNIFICANCE_LEVEL, HISTORY_DAYS
from wattloom.sources.catalog import DRIFT_CHECKS

TEST_KEY = ("meter_id", "forecast_date")
SAMPLE_COLUMNS = ("series_kwh", "reference_kwh")
TEST_COLUMNS = (
    "n_current",
    "n_reference",
    "ks_statistic",
    "ks_pvalue",
    "drift_detected",
)

# Number of evenly spaced quantiles used to approximate each fleet-wide sample.
_FLEET_QUANTILES = 1000


def samples(
    gold: DataFrame,
    run_time: datetime,
    days: int = HISTORY_DAYS,
    open_hour: bool = False,
) -> DataFrame:
    """Build each meter's prepared series and raw hourly reference sample in a single scan."""
    return _with_reference(
        series.prepare(gold, run_time, days, earlier_days=days, open_hour=open_hour),
        days,
    )


def build_samples_for_runs(
    gold: DataFrame, run_times: list[datetime], days: int = HISTORY_DAYS
) -> DataFrame:
    """Build ``samples`` for multiple past runs, reading and shuffling gold only once."""
    histories = series.build_history_for_runs(
        gold, run_times, timedelta(days=2 * days), timedelta()
    )
    run_histories = histories.withColumn("forecast_date", explode_hours(run_times))
    return _with_reference(series.prepare_at_forecast_dates(run_histories, days), days)


def _reference_window(days: int) -> list[Column]:
    return [add_hours("forecast_date", -24 * days * n_windows) for n_windows in (2, 1)]


def _with_reference(prepared: DataFrame, days: int) -> DataFrame:
    return prepared.withColumn(
        "reference_kwh",
        F.array_compact(series.observed_between(*_reference_window(days))),
    )


def build_prepared_samples(
    gold: DataFrame, run_time: datetime, days: int = HISTORY_DAYS
) -> DataFrame:
    """Build ``samples`` with gap filling and outlier capping also applied to the reference window."""
    histories = series.build_history(series.get_recent_hours(gold, run_time, 2 * days))
    histories = histories.withColumn("forecast_date", F.lit(floor_hour(run_time)))
    reference_series = series.with_window(histories, *_reference_window(days))
    reference_kwh = F.transform("series_kwh", lambda kwh: fast_round(kwh, 6)).alias(
        "reference_kwh"
    )
    return series.prepare_at_forecast_dates(
        reference_series.select(*histories.columns, reference_kwh), days
    )


def ks_statistics(
    sample_rows: DataFrame, keys: Sequence[str], longest: int
) -> DataFrame:
    """Compute the two-sample Kolmogorov-Smirnov (KS) statistic per row, or null if either sample is empty.

    Values are compared at six decimal places. The reference must already be rounded and have at
    most ``longest`` values. ``ks_gap`` is an integer: the statistic times both sample sizes.

    The current ECDF is furthest above the reference ECDF at a current value (D+) and furthest
    below it just before one (D-), so each current value is ranked within the reference. Among
    tied values the last maximises D+ and the first maximises D-, so ties count as a single step.
    """
    sorted_samples = sample_rows.withColumns(
        {name: F.sort_array(name) for name in SAMPLE_COLUMNS}
    )
    values = sorted_samples.select(
        *keys,
        "reference_kwh",
        F.array_size("series_kwh").alias("n_current"),
        F.array_size("reference_kwh").alias("n_reference"),
        F.posexplode_outer("series_kwh").alias("position", "kwh"),
    ).withColumn("kwh", fast_round("kwh", 6))
    values = with_rank(values, "n_below", "kwh", "reference_kwh", longest, ties=False)
    values = with_rank(values, "n_up_to", "kwh", "reference_kwh", longest)

    n_current = F.col("n_current").cast("long")
    n_reference = F.col("n_reference").cast("long")
    d_plus = (F.col("position") + 1) * n_reference - F.col("n_up_to") * n_current
    d_minus = F.col("n_below") * n_current - F.col("position") * n_reference
    gaps = values.groupBy(*keys, "n_current", "n_reference").agg(
        F.max(F.greatest(d_plus, d_minus)).alias("ks_gap")
    )
    return gaps.withColumn(
        "ks_statistic", F.try_divide("ks_gap", n_current * n_reference)
    )


def run_exact_ks_tests(sample_rows: DataFrame, days: int = HISTORY_DAYS) -> DataFrame:
    """Run an exact KS test per meter and run. An empty reference gives null results and no drift."""
    pvalue = exact_pvalue(F.col("ks_gap"), F.col("n_current"), F.col("n_reference"))
    return _with_drift_flag(
        ks_statistics(sample_rows, TEST_KEY, 24 * days), "ks_pvalue", pvalue
    )


def run_asymptotic_ks_tests(
    sample_rows: DataFrame, days: int = HISTORY_DAYS
) -> DataFrame:
    """Run the same tests as ``run_exact_ks_tests``, using the asymptotic p-value."""
    pvalue = limit_pvalue(
        F.col("ks_statistic"), F.col("n_current"), F.col("n_reference")
    )
    return _with_drift_flag(
        ks_statistics(sample_rows, TEST_KEY, 24 * days), "limit_pvalue", pvalue
    )


def _with_drift_flag(
    ks_results: DataFrame, pvalue_col: str, pvalue: Column
) -> DataFrame:
    has_drift = F.coalesce(F.col(pvalue_col) < DRIFT_SIGNIFICANCE_LEVEL, F.lit(False))
    return with_column_evaluated_once(
        ks_results, pvalue_col, F.round(pvalue, 9)
    ).withColumn("drift_detected", has_drift)


def to_drift_checks(ks_results: DataFrame, days: int = HISTORY_DAYS) -> DataFrame:
    """Convert KS results to drift table rows, replacing NaN with null and labelling the reference as sliding."""
    output_columns = {
        "ks_statistic": finite_or_null("ks_statistic"),
        "ks_pvalue": finite_or_null("ks_pvalue"),
        "drift_detected": F.coalesce("drift_detected", F.lit(False)),
        "reference_period": F.lit(f"{days}d-glissement"),
    }
    return ks_results.withColumns(output_columns).select(*DRIFT_CHECKS.columns)


def find_drift_episodes(checks: DataFrame) -> DataFrame:
    """Group consecutive detections into episodes, keyed by the next drift-free check and open if there is none."""
    reverse_time = (-F.unix_micros("forecast_date")).alias("age")
    checks = checks.select(
        "meter_id", "forecast_date", "ks_statistic", "drift_detected", reverse_time
    )
    has_drift = F.col("drift_detected").eqNullSafe(True)
    episodes = (
        with_running_max(
            checks, ["meter_id"], "age", F.when(~has_drift, F.col("age")), "next_calm"
        )
        .filter(has_drift)
        .groupBy("meter_id", "next_calm")
        .agg(
            F.min("forecast_date").alias("first_date"),
            F.max("forecast_date").alias("last_date"),
            F.count("*").cast("int").alias("n_checks"),
            F.max(finite_or_null("ks_statistic")).alias("max_statistic"),
        )
    )
    return episodes.withColumn("is_open", F.isnull("next_calm")).drop("next_calm")


def estimate_fleet_drift(
    gold: DataFrame, run_time: datetime, days: int = HISTORY_DAYS
) -> DataFrame:
    """Estimate the KS statistic per tariff period, pooled over all meters, to within about 0.002.

    Each sample is reduced to a mergeable sketch before the shuffle, and their quantiles are compared.
    """
    end_ts = floor_hour(run_time)
    window = timedelta(days=days)
    totals = hourly_totals(
        gold.filter(in_period("hour_ts", end_ts - 2 * window, end_ts)), "tariff_period"
    )
    is_current = F.col("hour_ts") >= end_ts - window
    current, reference = (
        F.when(in_window, F.col("consumption_kwh"))
        for in_window in (is_current, ~is_current)
    )
    levels = F.expr(
        f"array({', '.join(f'{(k + 0.5) / _FLEET_QUANTILES}D' for k in range(_FLEET_QUANTILES))})"
    )
    quantiles = totals.groupBy("tariff_period").agg(
        F.struct(
            F.count(current).alias("n_current"), F.count(reference).alias("n_reference")
        ).alias("sizes"),
        F.percentile_approx(current, levels, SKETCH_ACCURACY).alias("series_kwh"),
        F.percentile_approx(reference, levels, SKETCH_ACCURACY).alias("reference_kwh"),
    )
    ks_results = ks_statistics(quantiles, ["tariff_period", "sizes"], _FLEET_QUANTILES)
    return ks_results.select("tariff_period", "sizes.*", "ks_statistic")
