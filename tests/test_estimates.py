"""Test that approximate quantiles and distinct counts stay within their stated error bounds."""

import numpy as np
from pyspark.sql import functions as F
from pytest import approx

from tests.support import assert_same_rows, collect_rows, run_sql
from wattloom.operators.requests import estimate_distinct_callers
from wattloom.plans import gold, requests
from wattloom.plans.shared_sql import HOURLY_TOTALS


def assert_quantiles(
    actual_df, groups: list[dict], count_col: str, quantiles: dict[str, float]
) -> None:
    keys = [name for name in groups[0] if name != "members"]
    values_by_key = {
        tuple(group[key] for key in keys): np.array(group["members"])
        for group in groups
    }
    for row in collect_rows(actual_df):
        values = values_by_key.pop(tuple(row[key] for key in keys))
        assert row[count_col] == len(values)
        assert [row[name] for name in quantiles] == sorted(
            row[name] for name in quantiles
        )
        for name, quantile in quantiles.items():
            assert row[name] in values
            assert (values < row[name]).sum() <= (quantile + 0.001) * len(values) + 1
            assert (values <= row[name]).sum() >= (quantile - 0.001) * len(values) - 1
    assert not values_by_key


def test_load_profile(spark, data_dir):
    query = f"SELECT hour(hour_ts) AS hour_of_day, list(kwh) AS members FROM ({HOURLY_TOTALS}) GROUP BY ALL"
    quantiles = {"q1_kwh": 0.25, "median_kwh": 0.5, "q3_kwh": 0.75, "p99_kwh": 0.99}
    assert_quantiles(
        gold.approx_fleet_quantiles(spark, data_dir),
        run_sql(data_dir, query),
        "n_values",
        quantiles,
    )


def test_latency_percentiles(spark, data_dir):
    query = """
    SELECT logged_at::DATE AS log_day, url_path, list(duration_ms) AS members
    FROM (SELECT DISTINCT * FROM api_requests) WHERE isfinite(duration_ms) GROUP BY ALL
    """
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    assert_quantiles(
        requests.approx_request_latency(spark, data_dir),
        run_sql(data_dir, query),
        "n_requests",
        quantiles,
    )


def test_distinct_callers(spark, data_dir):
    exact_counts_sql = """
    SELECT DISTINCT logged_at::DATE AS log_day,
           (count(DISTINCT client_ip) OVER (PARTITION BY log_day))::DOUBLE AS n_addresses,
           (count(DISTINCT meter_id) OVER (PARTITION BY log_day))::DOUBLE AS n_meters,
           (count(DISTINCT client_ip) OVER (ORDER BY log_day))::DOUBLE AS n_addresses_to_date
    FROM api_requests
    """
    assert_same_rows(
        run_sql(data_dir, exact_counts_sql),
        requests.approx_distinct_callers(spark, data_dir),
        tolerance=0.02,
    )


def test_distinct_callers_at_high_cardinality(spark):
    requests_df = spark.range(1_000_000).select(
        F.timestamp_seconds(F.when(F.col("id") < 500_000, 0).otherwise(86400)).alias(
            "logged_at"
        ),
        F.least("id", F.lit(800_000)).cast("string").alias("client_ip"),
        F.lit(None).cast("long").alias("meter_id"),
    )
    first_day, second_day = (
        estimate_distinct_callers(requests_df).orderBy("log_day").collect()
    )
    assert first_day[1:] == approx((500_000, 0, 500_000), rel=0.02)
    assert second_day[1:] == approx((300_000, 0, 800_000), rel=0.02)
