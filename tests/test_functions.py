"""Test column helpers against reference implementations in a non-UTC Spark session."""

from datetime import UTC, datetime, timedelta
from random import Random

from pyspark.sql import functions as F

from tests.support import INF, NAN, collect_rows
from wattloom.functions import clock
from wattloom.functions.evaluation import with_rank
from wattloom.functions.numbers import fast_round


def test_fast_round_matches_spark_round(spark):
    rng = Random(5)
    values = [
        None,
        NAN,
        INF,
        -INF,
        1e308,
        -0.0,
        -1e-12,
        0.125,
        -0.125,
        1.005,
        2.675,
        0.0000005,
    ]
    values += [
        round(rng.uniform(-1, 1) * 10 ** rng.randint(0, 14), rng.randint(2, 11))
        for _ in range(20_000)
    ]
    df = spark.createDataFrame([(value,) for value in values], "x double")
    for decimals in (2, 6, 9):
        assert (
            df.filter(
                ~fast_round("x", decimals).eqNullSafe(F.round("x", decimals))
            ).take(3)
            == []
        )


def test_time_helpers_use_utc(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999999, UTC),
        datetime(2024, 2, 29, 18, 15, tzinfo=UTC),
        datetime(2025, 2, 16, 23, 59, 59, tzinfo=UTC),
        datetime(2025, 2, 17, tzinfo=UTC),
    ]
    helpers = (
        clock.utc_hour,
        clock.utc_day,
        clock.week_start,
        clock.hour_digits,
        clock.hour_bit,
        clock.iso_hour,
    )
    df = spark.createDataFrame([(ts,) for ts in timestamps], "moment timestamp")
    actual = collect_rows(
        df.select(*[helper("moment").alias(helper.__name__) for helper in helpers])
    )
    assert [tuple(row.values()) for row in actual] == [
        (
            ts.replace(minute=0, second=0, microsecond=0),
            ts.date(),
            ts.date() - timedelta(days=ts.weekday()),
            int(f"{ts:%Y%m%d%H}"),
            2**ts.hour,
            f"{ts:%Y-%m-%dT%H}:00:00",
        )
        for ts in timestamps
    ]


def test_rank_counts_elements_up_to_value(spark):
    cases = [
        ([i // 2 for i in range(length)], value)
        for length in range(9)
        for value in range(-1, 5)
    ]
    df = spark.createDataFrame(cases, "ascending array<int>, value int")
    df = with_rank(df, "below", "value", "ascending", longest=8, ties=False)
    for sorted_values, value, n_below, n_at_or_below in with_rank(
        df, "up_to", "value", "ascending", longest=8
    ).collect():
        assert (n_below, n_at_or_below) == (
            sum(x < value for x in sorted_values),
            sum(x <= value for x in sorted_values),
        )
