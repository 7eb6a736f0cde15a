"""Tests that skew-aware operators stay balanced and match plain Spark when a hot key holds a third of the rows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows, physical_plan
from wattloom.operators import skew
from wattloom.operators.quantiles import summarize_with_quantiles

N_ROWS = 300_000


def assert_dataframes_equal(actual, expected) -> None:
    actual = actual.select(*expected.columns)
    assert actual.exceptAll(expected).union(expected.exceptAll(actual)).take(3) == []


@pytest.fixture(scope="module")
def rows(spark):
    """Skewed data: key 0 is hot, with times clustered near zero. Other keys have from one to a few thousand rows."""
    row_id = F.col("id")
    return spark.range(N_ROWS).select(
        F.when(row_id % 3 == 0, 0).otherwise(F.floor(F.cbrt(row_id))).alias("key"),
        (row_id * row_id * row_id).alias("time"),
        F.when(row_id % 11 > 0, F.pmod(F.hash(row_id), F.lit(50_000)) / 8).alias(
            "value"
        ),
    )


def test_range_slicer_splits_hot_key_and_preserves_order(rows):
    sliced = (
        skew.RangeSlicer(rows, ["key"], "time").assign(rows).filter(F.col("key") == 0)
    )
    slices = (
        sliced.groupBy(skew.SLICE_COLUMN)
        .agg(F.count("*"), F.min("time"), F.max("time"))
        .orderBy(skew.SLICE_COLUMN)
        .collect()
    )
    assert max(size for _, size, _, _ in slices) < N_ROWS / 10
    assert all(
        previous[3] < current[2] for previous, current in zip(slices, slices[1:])
    )


def test_with_neighbours_matches_plain_window(rows):
    window = Window.partitionBy("key").orderBy("time")
    row = F.struct("time", "value")
    window_exprs = {
        "previous": F.lag(row),
        "following": F.lead(row),
        "first": F.first(row),
    }
    expected = rows.withColumns(
        {name: expr.over(window) for name, expr in window_exprs.items()}
    )
    actual = skew.with_neighbours(rows, ["key"], ["time"])
    fields = [
        F.col(f"{name}.{field}").alias(f"{name}_{field}")
        for name in window_exprs
        for field in ("time", "value")
    ]
    assert_dataframes_equal(
        actual.select(*rows.columns, *fields), expected.select(*rows.columns, *fields)
    )


def test_running_max_matches_plain_window(rows):
    expected = rows.withColumn(
        "peak", F.max("value").over(Window.partitionBy("key").orderBy("time"))
    )
    assert_dataframes_equal(
        skew.with_running_max(rows, ["key"], "time", F.col("value"), "peak"), expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_plain_join(spark, rows, how):
    lookup = spark.createDataFrame(
        [(0, "a"), (0, "b"), (5, None), (999, "c")], "key bigint, name string"
    )
    assert_dataframes_equal(
        skew.salted_join(rows, lookup, ["key"], "time", how),
        rows.join(lookup, "key", how),
    )


def test_as_of_join_matches_brute_force(spark, rows):
    changes = [(0, 27, 1), (0, 10**12, None), (0, 10**16, 3), (40, 0, 4), (999, 0, 5)]
    states = spark.createDataFrame(changes, "key bigint, since bigint, level int")
    valid_state = F.when(F.col("since") <= F.col("time"), F.struct("since", "level"))
    expected = (
        rows.join(states, "key", "left")
        .groupBy(*rows.columns)
        .agg(F.max(valid_state).alias("state"))
    )
    actual = skew.as_of_join(
        rows, states, ["key"], at="time", valid_from="since", spread_by="time"
    )
    assert_dataframes_equal(actual, expected.select(*rows.columns, "state.*"))


def test_quantiles_match_spark_exact_percentiles(rows):
    rows = rows.withColumn("key", F.nullif("key", F.lit(0)))
    quantiles = {"least": 0.0, "median": 0.5, "high": 0.95, "greatest": 1.0}
    percentile_exprs = [
        F.percentile("value", quantile).alias(name)
        for name, quantile in quantiles.items()
    ]
    expected = rows.groupBy("key").agg(F.count("*").alias("n"), *percentile_exprs)
    actual = summarize_with_quantiles(
        rows, ["key"], "value", quantiles, [F.count("*").alias("n")]
    )
    assert_same_rows(actual, expected, tolerance=1e-12)


@pytest.mark.parametrize(
    "n_rows, is_broadcast",
    [(skew.MOST_LOOKUP_ROWS, True), (skew.MOST_LOOKUP_ROWS + 1, False)],
)
def test_only_small_lookup_tables_are_broadcast(unaided_spark, n_rows, is_broadcast):
    joined = unaided_spark.range(10).join(
        skew.broadcast_if_small(unaided_spark.range(n_rows)), "id"
    )
    assert ("BroadcastHashJoin" in physical_plan(joined)) == is_broadcast
