"""Transform hourly totals into regular, cleaned time series for models and drift tests.

The data has three representations:

* *hourly*: one row per meter and hour.
* *history*: one row per meter, with the hourly values of a given time range in arrays.
* *series*: a history row plus ``forecast_date`` and the prepared window that ends there, as
  ``first_hour``, ``n_points`` and the array ``series_kwh``.

The gold table is aggregated to one value per meter and hour before it is grouped by meter, so row
size is bounded by the time range rather than the input volume. Any number of windows can then be
sliced from the history row without another shuffle.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattloom.functions.clock import add_hours, floor_hour, hours_between, in_period
from wattloom.functions.numbers import (
    array_mean,
    array_sum,
    transform_with_scalar,
    percent,
    fast_round,
)
from wattloom.operators.consumption import hourly_totals
from wattloom.session import get_shuffle_partitions
from wattloom.settings import (
    OUTLIER_IQR_MULTIPLIER,
    HISTORY_DAYS,
    SEASON_HOURS,
    TRAIN_PERCENT,
)

# A value counts as capped only if it exceeds the cap by more than this, which rules out rounding error.
CAP_TOLERANCE = 1e-7
# A sum of squares below this is rounding noise, so the series is treated as constant.
NO_VARIATION = 1e-12


def get_recent_hours(
    gold: DataFrame,
    run_time: datetime,
    days: int = HISTORY_DAYS,
    open_hour: bool = False,
) -> DataFrame:
    """Return hourly totals for the ``days`` before the run, including its incomplete hour only if ``open_hour`` is set."""
    run_hour = floor_hour(run_time)
    return hourly_totals(
        gold.filter(
            in_period(
                "hour_ts",
                run_hour - timedelta(days=days),
                run_hour + timedelta(hours=open_hour),
            )
        )
    )


def _with_next_hour(hourly: DataFrame) -> DataFrame:
    meter_window = Window.partitionBy("meter_id").orderBy("hour_ts")
    hours_to_next = hours_between("hour_ts", F.lead("hour_ts").over(meter_window))
    return hourly.withColumns(
        {
            "distance": F.coalesce(hours_to_next, F.lit(1)),
            "next_kwh": F.lead("consumption_kwh").over(meter_window),
        }
    )


def gap_report(hourly: DataFrame) -> DataFrame:
    """Summarize the missing hours between each meter's first and last observation."""
    gap_hours = F.col("distance") - 1
    return (
        _with_next_hour(hourly)
        .groupBy("meter_id")
        .agg(
            F.min("hour_ts").alias("first_hour"),
            F.max("hour_ts").alias("last_hour"),
            F.sum("distance").cast("int").alias("n_hours"),
            F.sum(gap_hours).cast("int").alias("n_missing"),
            percent(F.sum(gap_hours), F.sum("distance")).alias("missing_pct"),
            F.count_if(gap_hours > 0).cast("int").alias("n_gaps"),
            F.max(gap_hours).alias("longest_gap"),
        )
    )


def fill_gaps(hourly: DataFrame) -> DataFrame:
    """Fill interior gaps by linear interpolation, then clip negative values to zero.

    Each observation is exploded into the missing hours that follow it, which avoids a calendar
    table join. ``observed_kwh`` keeps the measured value and is null for interpolated hours.
    """
    exploded = _with_next_hour(hourly).withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.col("distance") - 1))
    )
    step = F.col("step")
    value = F.col("consumption_kwh")
    observed = F.when(step == 0, value)
    interpolated = fast_round(
        value + (F.col("next_kwh") - value) * step / F.col("distance"), 9
    )
    return exploded.select(
        "meter_id",
        add_hours("hour_ts", step).alias("hour_ts"),
        F.greatest(F.coalesce(observed, interpolated), F.lit(0.0)).alias(
            "consumption_kwh"
        ),
        (step > 0).alias("is_filled"),
        observed.alias("observed_kwh"),
    )


def build_history(hourly: DataFrame) -> DataFrame:
    """Fill gaps and collect each meter's hourly values into the arrays ``filled_kwh`` and ``observed_kwh``."""
    sorted_hours = F.sort_array(
        F.collect_list(F.struct("hour_ts", "consumption_kwh", "observed_kwh"))
    )
    aggregated = (
        fill_gaps(hourly)
        .groupBy("meter_id")
        .agg(F.min("hour_ts").alias("start"), sorted_hours.alias("hours"))
    )
    return aggregated.select(
        "meter_id",
        F.col("start").alias("history_start"),
        F.col("hours.consumption_kwh").alias("filled_kwh"),
        F.col("hours.observed_kwh").alias("observed_kwh"),
    )


def build_history_for_runs(
    gold: DataFrame,
    run_times: list[datetime],
    lookback: timedelta,
    lookahead: timedelta,
) -> DataFrame:
    """Build histories spanning from ``lookback`` before the first run to ``lookahead`` after the last.

    Adaptive query execution sizes tasks by shuffled bytes and can't know that every meter is then
    processed once per run. An explicit partition count prevents it from coalescing the partitions.
    """
    in_range = in_period(
        "hour_ts",
        floor_hour(min(run_times)) - lookback,
        floor_hour(max(run_times)) + lookahead,
    )
    return build_history(
        hourly_totals(gold.filter(in_range)).repartition(
            get_shuffle_partitions(gold.sparkSession), "meter_id"
        )
    )


def _hour_offset(timestamp: Column) -> Column:
    """Return the hours from ``history_start`` to ``timestamp``, clipped at zero. May exceed the history's length."""
    return F.greatest(hours_between("history_start", timestamp), F.lit(0))


def observed_between(start: Column, end: Column) -> Column:
    """Slice a history's observed values from ``start`` (inclusive) to ``end`` (exclusive). Gaps are null."""
    return F.slice(
        "observed_kwh", _hour_offset(start) + 1, _hour_offset(end) - _hour_offset(start)
    )


def with_window(histories: DataFrame, start: Column, end: Column) -> DataFrame:
    """Add the prepared window from ``start`` to ``end`` (exclusive). It is empty if nothing was observed.

    The window is trimmed to its first and last observation, so no interpolated value depends on
    data outside the window.
    """
    flagged = histories.withColumn(
        "is_observed", F.transform(observed_between(start, end), F.isnotnull)
    )
    with_bounds = flagged.withColumns(
        {
            "from_start": F.array_position("is_observed", True).cast("int"),
            "from_end": F.array_position(F.reverse("is_observed"), True).cast("int"),
        }
    )
    trimmed_length = (
        F.array_size("is_observed") - F.col("from_start") - F.col("from_end") + 2
    )
    with_offsets = with_bounds.withColumns(
        {
            "first_position": _hour_offset(start)
            + F.greatest(F.col("from_start") - 1, F.lit(0)),
            "n_points": F.when(F.col("from_start") > 0, trimmed_length).otherwise(0),
        }
    )
    sliced = with_offsets.withColumns(
        {
            "first_hour": add_hours("history_start", F.col("first_position")),
            "uncapped_kwh": F.slice(
                "filled_kwh", F.col("first_position") + 1, F.col("n_points")
            ),
        }
    )
    return _cap_outliers(sliced.drop("is_observed", "from_start", "from_end"))


def _cap_outliers(windows: DataFrame) -> DataFrame:
    def interpolate_quantile(level: float) -> Column:
        position = (F.col("n_points") - 1) * level
        lower, upper = (
            F.get("ascending", round_fn(position).cast("int"))
            for round_fn in (F.floor, F.ceil)
        )
        return lower + (upper - lower) * (position - F.floor(position))

    return (
        windows.withColumn("ascending", F.sort_array("uncapped_kwh"))
        .withColumns(
            {"q1": interpolate_quantile(0.25), "q3": interpolate_quantile(0.75)}
        )
        .withColumn(
            "cap_kwh",
            F.col("q3") + OUTLIER_IQR_MULTIPLIER * (F.col("q3") - F.col("q1")),
        )
        .withColumn(
            "series_kwh",
            transform_with_scalar(
                "uncapped_kwh", "cap_kwh", lambda kwh, cap: F.least(kwh, cap)
            ),
        )
        .drop("ascending")
    )


def prepare_at_forecast_dates(
    histories: DataFrame, days: int = HISTORY_DAYS, open_hour: bool = False
) -> DataFrame:
    """Prepare the series ending at each history row's ``forecast_date``, dropping windows with no observations."""
    start = add_hours("forecast_date", -24 * days)
    end = add_hours("forecast_date", int(open_hour))
    return with_window(
        histories.filter(F.exists(observed_between(start, end), F.isnotnull)),
        start,
        end,
    )


def prepare(
    gold: DataFrame,
    run_time: datetime,
    days: int = HISTORY_DAYS,
    earlier_days: int = 0,
    open_hour: bool = False,
) -> DataFrame:
    """Prepare each meter's series for one run, keeping ``earlier_days`` of extra history before the window."""
    histories = build_history(
        get_recent_hours(gold, run_time, days + earlier_days, open_hour)
    )
    return prepare_at_forecast_dates(
        histories.withColumn("forecast_date", F.lit(floor_hour(run_time))),
        days,
        open_hour,
    )


def hour_after(steps: Column | int) -> Column:
    """Return the timestamp ``steps`` hours after the last point of a series."""
    return add_hours("first_hour", F.col("n_points") - 1 + steps)


def train_size() -> Column:
    """Return the number of training hours. Uses integer arithmetic so that 70% of 90 is 63, not 62.99..."""
    return F.expr(f"int(n_points * {TRAIN_PERCENT} div 100)")


def explode_hours(series: DataFrame) -> DataFrame:
    """Explode each series into hourly rows with a zero-based ``position``, ``hour_ts`` and ``consumption_kwh``."""
    # Series are never empty. The outer explode only stops Spark from computing each one twice for an emptiness check.
    hourly = series.select(
        "*", F.posexplode_outer("series_kwh").alias("position", "consumption_kwh")
    )
    return hourly.withColumn("hour_ts", add_hours("first_hour", F.col("position")))


def prepared_hours(series: DataFrame) -> DataFrame:
    """Return the prepared hourly values with ``is_filled`` and ``is_capped`` flags."""
    excess_kwh = F.get("uncapped_kwh", "position") - F.col("consumption_kwh")
    return explode_hours(series).select(
        "meter_id",
        "hour_ts",
        "consumption_kwh",
        F.isnull(
            F.get("observed_kwh", F.col("first_position") + F.col("position"))
        ).alias("is_filled"),
        (excess_kwh > CAP_TOLERANCE).alias("is_capped"),
    )


def cap_report(series: DataFrame) -> DataFrame:
    """Report each series' quartiles, outlier cap, number of capped values and total kWh removed."""
    excess_kwh = transform_with_scalar(
        "uncapped_kwh", "cap_kwh", lambda kwh, cap: kwh - cap
    )
    with_excess = series.withColumn(
        "excess", F.filter(excess_kwh, lambda kwh: kwh > CAP_TOLERANCE)
    )
    return with_excess.select(
        "meter_id",
        "n_points",
        "q1",
        "q3",
        "cap_kwh",
        F.array_size("excess").alias("n_capped"),
        array_sum("excess").alias("removed_kwh"),
    )


def train_test_split(series: DataFrame) -> DataFrame:
    """Split each series chronologically, labeling the earlier hours 'train' and the rest 'test'."""
    return explode_hours(series).select(
        "meter_id",
        "hour_ts",
        (F.col("position") + 1).alias("hour_no"),
        F.when(F.col("position") < train_size(), "train")
        .otherwise("test")
        .alias("split_name"),
        "consumption_kwh",
    )


def with_statistics(series: DataFrame) -> DataFrame:
    """Add the mean, min, max, sum of squared deviations, and population and sample standard deviations."""
    min_kwh = F.array_min("series_kwh")
    max_kwh = F.array_max("series_kwh")
    # Clip the mean to [min, max] so that it is exact for a constant series of any magnitude.
    mean_kwh = F.least(F.greatest(array_mean("series_kwh"), min_kwh), max_kwh)
    sum_of_squares = array_sum(
        transform_with_scalar(
            "series_kwh", "mean_kwh", lambda kwh, mean: (kwh - mean) * (kwh - mean)
        )
    )
    with_stats = series.withColumns(
        {"mean_kwh": mean_kwh, "min_kwh": min_kwh, "max_kwh": max_kwh}
    )
    return with_stats.withColumn("squares", sum_of_squares).withColumns(
        {
            "std_population": F.round(F.sqrt(F.col("squares") / F.col("n_points")), 9),
            "std_sample": F.round(
                F.sqrt(F.try_divide("squares", F.col("n_points") - 1)), 9
            ),
        }
    )


def lagged_value(lag: int) -> Column:
    """Return the value ``lag`` hours earlier, or null before the series starts. Requires ``explode_hours`` rows."""
    return F.expr(f"get(series_kwh, position - {lag})")


def daily_change(lag: int = 0) -> Column:
    """Return the day-over-day difference, lagged by ``lag`` hours. Requires ``explode_hours`` rows."""
    return lagged_value(lag) - lagged_value(lag + SEASON_HOURS)


def seasonal_difference(series: DataFrame) -> DataFrame:
    """Compute each hour's difference from the same hour a day earlier, starting on the series' second day."""
    hourly = explode_hours(series).filter(F.col("position") >= SEASON_HOURS)
    return hourly.select(
        "meter_id",
        "hour_ts",
        "consumption_kwh",
        lagged_value(SEASON_HOURS).alias("day_before_kwh"),
        fast_round(daily_change(), 9).alias("difference_kwh"),
    )


def autocorrelation(series: DataFrame, max_lag: int = 2 * SEASON_HOURS) -> DataFrame:
    """Compute each series' autocorrelation up to ``max_lag``, aggregating all lags in a single pass."""
    agg_exprs = [
        F.expr(
            f"sum((consumption_kwh - mean_kwh) * (get(series_kwh, position - {lag}) - mean_kwh))"
        )
        for lag in range(max_lag + 1)
    ]
    product_sums = explode_hours(with_statistics(series)).groupBy(
        "meter_id", "n_points"
    )
    product_sums = product_sums.agg(F.array(*agg_exprs).alias("sums"))
    sums_by_lag = product_sums.select(
        "*", F.posexplode("sums").alias("lag_hours", "product")
    )
    sum_of_squares = F.get("sums", 0)
    return sums_by_lag.filter(
        F.col("lag_hours").between(1, F.col("n_points") - 1)
    ).select(
        "meter_id",
        "lag_hours",
        (F.col("n_points") - F.col("lag_hours")).alias("n_pairs"),
        F.when(
            sum_of_squares >= NO_VARIATION,
            fast_round(F.col("product") / sum_of_squares, 9),
        ).alias("autocorrelation"),
    )
