"""Monitoring and auditing the forecast service from its request log.

The log shipper may deliver a record more than once. Duplicates are identical, so ``distinct`` over
the request ID and the required columns is enough to deduplicate them.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattloom.functions.clock import hour_of_day, utc_day, utc_hour
from wattloom.functions.numbers import finite_or_null, is_finite, percent, fast_round
from wattloom.operators.quantiles import sketch_quantiles, summarize_with_quantiles
from wattloom.operators.skew import as_of_join
from wattloom.sources.catalog import FAILED_REQUESTS, REQUEST_LOG

FORECAST_PATH = "/forecast/consumption"
DATE_PARAMETER = "date="

# HyperLogLog sketches use 2^16 buckets: 32 KB per sketch, with a standard error of 0.4%.
_SKETCH_BITS = 16


def to_log_records(requests: DataFrame) -> DataFrame:
    """Conform requests to the log schema, adding ``log_day`` and rounding durations to 0.01 ms."""
    derived_cols = {
        "log_day": utc_day("logged_at"),
        "duration_ms": fast_round("duration_ms", 2),
    }
    return requests.withColumns(derived_cols).select(*REQUEST_LOG.columns)


def filter_failed_requests(requests: DataFrame) -> DataFrame:
    return requests.filter(F.col("status_code") >= 400).select(*FAILED_REQUESTS.columns)


def error_counts(distinct_failures: DataFrame) -> DataFrame:
    """Aggregate failed requests by hour and status code."""
    return distinct_failures.groupBy(
        utc_hour("logged_at").alias("hour_ts"), "status_code"
    ).agg(
        F.count("*").alias("n_requests"),
        F.min("logged_at").alias("first_seen"),
        F.max("logged_at").alias("last_seen"),
        F.max(finite_or_null("duration_ms")).alias("max_ms"),
    )


def hourly_rollup(requests: DataFrame) -> DataFrame:
    """Compute request counts, error counts and exact latency percentiles by hour and path."""
    status = F.col("status_code")
    duration = F.col("duration")
    hour = utc_hour("logged_at").alias("hour_ts")
    finite_duration = finite_or_null("duration_ms").alias("duration")
    deduplicated = requests.select(
        "request_id", hour, "url_path", status, finite_duration
    ).distinct()
    agg_exprs = [
        F.count("*").alias("n_requests"),
        F.count_if(status.between(400, 499)).alias("n_client_errors"),
        F.count_if(status >= 500).alias("n_server_errors"),
        percent(F.count_if(status >= 400), F.count("*")).alias("error_pct"),
        F.avg(duration).alias("mean_ms"),
        F.max(duration).alias("max_ms"),
    ]
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95}
    rollup = summarize_with_quantiles(
        deduplicated, ["hour_ts", "url_path"], "duration", quantiles, agg_exprs
    )
    return rollup.select(*rollup.drop("max_ms").columns, "max_ms")


def daily_latency(requests: DataFrame) -> DataFrame:
    """Compute approximate latency percentiles by day and path."""
    with_duration = requests.filter(is_finite("duration_ms"))
    deduplicated = with_duration.select(
        "request_id", utc_day("logged_at").alias("log_day"), "url_path", "duration_ms"
    ).distinct()
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    return sketch_quantiles(
        deduplicated,
        ["log_day", "url_path"],
        "duration_ms",
        quantiles,
        count_as="n_requests",
    )


def estimate_distinct_callers(requests: DataFrame) -> DataFrame:
    """Estimate distinct client IPs and meters per day, plus cumulative distinct client IPs."""
    # HLL sketches ignore empty strings, so hash the IPs first.
    ip_hash = F.when(F.isnotnull("client_ip"), F.xxhash64("client_ip"))
    daily_sketches = requests.groupBy(utc_day("logged_at").alias("log_day")).agg(
        F.hll_sketch_agg(ip_hash, _SKETCH_BITS).alias("addresses"),
        F.hll_sketch_agg("meter_id", _SKETCH_BITS).alias("meters"),
    )
    # An unpartitioned window is safe here: it reads one fixed-size sketch per day, regardless of request volume.
    cumulative_window = Window.orderBy("log_day").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return daily_sketches.select(
        "log_day",
        F.hll_sketch_estimate("addresses").alias("n_addresses"),
        F.hll_sketch_estimate("meters").alias("n_meters"),
        F.hll_sketch_estimate(
            F.hll_union_agg("addresses").over(cumulative_window)
        ).alias("n_addresses_to_date"),
    )


def requested_day(query_params: str) -> Column:
    """Parse the last ``date`` query parameter, returning null unless it is a valid YYYY-MM-DD date."""
    # If the parameter is missing, the whole string is returned and its leading '&' yields an empty value.
    query_suffix = F.substring_index(
        F.concat(F.lit("&"), query_params), f"&{DATE_PARAMETER}", -1
    )
    value = F.substring_index(query_suffix, "&", 1)
    return F.regexp_extract(
        value, r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z", 0
    ).try_cast("date")


def _forecast_availability_history(forecasts: DataFrame) -> DataFrame:
    """Return the available hour count and total predicted kWh per meter and day, as of each ``forecast_date``."""
    hour_cols = [f"hour_{hour}" for hour in range(24)]
    pivoted = (
        forecasts.withColumn("hour", hour_of_day("hour_ts"))
        .groupBy("meter_id", utc_day("hour_ts").alias("requested_day"), "forecast_date")
        .agg(
            *[
                F.expr(f"max(predicted_kwh) FILTER (WHERE hour = {h}) AS {name}")
                for h, name in enumerate(hour_cols)
            ]
        )
    )
    keys = ["meter_id", "requested_day", "forecast_date"]
    cumulative_window = (
        Window.partitionBy(*keys[:2])
        .orderBy("forecast_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    forward_filled = pivoted.select(
        *keys,
        F.array(
            *[F.last(name, True).over(cumulative_window) for name in hour_cols]
        ).alias("hours"),
    )
    finite_values = F.filter("hours", is_finite)
    total = F.aggregate(
        finite_values,
        F.lit(None).cast("double"),
        lambda acc, kwh: F.coalesce(acc + kwh, kwh),
    )
    return forward_filled.select(
        *keys,
        F.array_size(F.array_compact("hours")).alias("n_hours"),
        total.alias("total_kwh"),
    )


def audit_forecast_requests(requests: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Derive the expected response to each forecast request from the forecasts available at request time."""
    forecast_requests = (
        requests.filter(
            (F.col("http_method") == "GET") & (F.col("url_path") == FORECAST_PATH)
        )
        .select(
            "request_id",
            "meter_id",
            "logged_at",
            requested_day("query_params").alias("requested_day"),
        )
        .distinct()
    )
    joined = as_of_join(
        forecast_requests,
        _forecast_availability_history(forecasts),
        ["meter_id", "requested_day"],
        at="logged_at",
        valid_from="forecast_date",
        spread_by="request_id",
    )
    is_malformed = F.isnull("meter_id") | F.isnull("requested_day")
    return joined.select(
        "request_id",
        "meter_id",
        "requested_day",
        F.when(is_malformed, 422)
        .when(F.isnull("n_hours"), 404)
        .otherwise(200)
        .alias("answer_code"),
        F.coalesce("n_hours", F.lit(0)).alias("n_hours"),
        "total_kwh",
    )
