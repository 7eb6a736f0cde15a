"""Test Kolmogorov-Smirnov drift detection against exact brute-force results."""

from fractions import Fraction
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F
from pytest import approx

from tests import brute_force
from tests.brute_force import run_drift_tests, hourly_sums
from tests.support import (
    NOW,
    assert_same_rows,
    time_at,
    group_rows,
    collect_rows,
    run_sql,
    collect_sorted_tuples,
)
from wattloom.functions.kolmogorov import exact_pvalue
from wattloom.operators.drift import ks_statistics
from wattloom.plans import drift


def compute_pvalues(spark, cases: list[tuple[int, int, int]]) -> list[float]:
    df = spark.createDataFrame(cases, "gap bigint, n int, m int").coalesce(1)
    return [
        row[0]
        for row in df.select(
            exact_pvalue(F.col("gap"), F.col("n"), F.col("m"))
        ).collect()
    ]


def test_pvalue_matches_exhaustive_permutation_test(spark):
    cases, expected = [], []
    for n, m in ((1, 1), (1, 6), (3, 3), (5, 2), (4, 6), (7, 5)):
        splits = [
            (first, sorted(set(range(n + m)) - set(first)))
            for first in combinations(range(n + m), n)
        ]
        gaps = np.array([brute_force.ks_statistic(*split) * n * m for split in splits])
        cases += [(gap, n, m) for gap in range(n * m + 1)]
        expected += [np.mean(gaps >= gap) for gap in range(n * m + 1)]
    assert compute_pvalues(spark, cases) == approx(expected, abs=1e-12)


def test_pvalue_is_exact_for_large_and_unequal_samples(spark):
    sizes = ((504, 504), (504, 413), (2, 504), (504, 31), (1500, 1400))
    cases = [
        (int(n * m * ks_stat), n, m)
        for n, m in sizes
        for ks_stat in (0.002, 0.03, 0.09, 0.2, 0.27, 0.7, 1)
    ]
    expected = [
        brute_force.ks_pvalue(Fraction(gap, n * m), n, m) for gap, n, m in cases
    ]
    assert compute_pvalues(spark, [*cases, (0, 5, 0)]) == approx(
        [*expected, None], abs=1e-11
    )


def test_ks_gap_handles_ties_and_is_symmetric(spark):
    rng = np.random.default_rng(3)
    samples = [
        [float(value) for value in rng.integers(-2, 3, rng.integers(1, 9))]
        for _ in range(200)
    ]
    pairs = [*zip(samples, samples[1:]), ([0.0, 1.0], [1.0, -0.0])]
    expected = [
        (pair_id, brute_force.ks_statistic(a, b) * len(a) * len(b))
        for pair_id, (a, b) in enumerate(pairs)
    ]
    rows = [(pair_id, *pair) for pair_id, pair in enumerate(pairs)]
    df = spark.createDataFrame(rows, "number int, a array<double>, b array<double>")
    for columns in (("series_kwh", "reference_kwh"), ("reference_kwh", "series_kwh")):
        actual_df = ks_statistics(df.toDF("number", *columns), ["number"], longest=8)
        assert collect_sorted_tuples(actual_df, "number", "ks_gap") == expected


def test_drift_compares_each_meter_to_its_raw_reference_window(spark, data_dir):
    assert_same_rows(
        drift.drift_test(spark, data_dir), run_drift_tests(hourly_sums(data_dir))
    )


def test_backfill_matches_individual_runs(spark, data_dir):
    dates = [time_at(hours) for hours in range(-96, 1, 6)]
    expected = [
        check | {"forecast_date": date}
        for date in dates
        for check in run_drift_tests(hourly_sums(data_dir), date)
    ]
    assert_same_rows(drift.drift_backfill(spark, data_dir), expected)


def test_upserts_drift_checks_by_key(spark, data_dir):
    expected_by_key = {
        (row["meter_id"], row["forecast_date"]): row
        for row in run_sql(data_dir, "FROM drift_checks")
    }
    for check in run_drift_tests(hourly_sums(data_dir)):
        result = {
            name: value for name, value in check.items() if not name.startswith("n_")
        }
        expected_by_key[check["meter_id"], NOW] = result | {
            "forecast_date": NOW,
            "reference_period": "21d-glissement",
        }
    assert_same_rows(
        drift.upsert_drift_checks(spark, data_dir), list(expected_by_key.values())
    )


def test_approx_fleet_drift_is_close_to_exact_statistic(spark, data_dir):
    query = """
    SELECT tariff_period, hour_ts >= '2025-01-26' AS is_current, round(sum(consumption_kwh), 6) AS kwh
    FROM hourly_energy WHERE isfinite(consumption_kwh) AND hour_ts >= '2025-01-05' AND hour_ts < '2025-02-16'
    GROUP BY meter_id, hour_ts, tariff_period
    """
    by_period = group_rows(run_sql(data_dir, query), "tariff_period")
    for row in collect_rows(drift.approx_fleet_drift(spark, data_dir)):
        samples = group_rows(by_period.pop(row["tariff_period"]), "is_current")
        current, reference = (
            [record["kwh"] for record in samples[is_current]]
            for is_current in (True, False)
        )
        assert (row["n_current"], row["n_reference"]) == (len(current), len(reference))
        expected = (
            float(brute_force.ks_statistic(current, reference))
            if current and reference
            else None
        )
        assert row["ks_statistic"] == approx(expected, abs=0.002)
    assert not by_period


def test_approx_fleet_drift_is_null_without_reference_data(spark, awkward_dir):
    rows = collect_rows(drift.approx_fleet_drift(spark, awkward_dir, time_at(-1000)))
    assert {(row["n_reference"], row["ks_statistic"]) for row in rows} == {(0, None)}
