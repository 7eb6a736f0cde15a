"""Merge rules that reduce streamed rows to one row per key.

Every rule is order-independent and idempotent, so batch boundaries and replays don't affect the result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.operators.skew import keep_latest


def last_received(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the last received reading per key. Rows from messages take precedence over imported rows."""
    keys_by_cardinality = sorted(keys, key=lambda name: name != "reading_ts")
    return keep_latest(
        readings,
        keys_by_cardinality,
        [F.isnotnull("message_id"), "stored_at", "message_id"],
    )


def last_sent(metrics: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the latest row per key by event time, so late-arriving data doesn't overwrite newer values."""
    return keep_latest(metrics, keys, ["sent_at", "received_at", "message_id"])


def widest_range(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge counter ranges per key and recompute consumption, which can't be merged directly."""
    merged_df = ranges.groupBy(*keys).agg(
        F.min("start_kwh").alias("start_kwh"), F.max("index_kwh").alias("index_kwh")
    )
    return merged_df.withColumn(
        "consumption_kwh", F.col("index_kwh") - F.col("start_kwh")
    )


def all_heard_hours(days: DataFrame, keys: Sequence[str]) -> DataFrame:
    return days.groupBy(*keys).agg(F.bit_or("heard_hours").alias("heard_hours"))
