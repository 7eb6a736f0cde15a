"""Detect reporting gaps: consecutive hours in which a meter sent no messages.

Activity is stored as a 24-bit mask per meter and day. A late message just sets the bit for its
hour, which shortens, splits or closes the gap containing it.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattloom.functions.clock import (
    add_hours,
    day_start,
    hour_bit,
    hours_between,
    utc_day,
)


def to_daily_activity_masks(messages: DataFrame) -> DataFrame:
    """Map each message's ``sent_at`` to its UTC day and a bitmask with the bit for its hour set."""
    return messages.select(
        "meter_id",
        utc_day("sent_at").alias("heard_day"),
        hour_bit("sent_at").alias("heard_hours"),
    )


def silences(daily_masks: DataFrame) -> DataFrame:
    """Return the gaps between each meter's successive active hours."""
    hours = daily_masks.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    active = hours.filter(F.bit_get("heard_hours", "hour") == 1).select(
        "meter_id", add_hours(day_start("heard_day"), F.col("hour")).alias("hour_ts")
    )
    intervals = active.withColumn(
        "next_ts",
        F.lead("hour_ts").over(Window.partitionBy("meter_id").orderBy("hour_ts")),
    )
    gaps = intervals.select(
        "meter_id",
        add_hours("hour_ts", 1).alias("first_hour"),
        add_hours("next_ts", -1).alias("last_hour"),
        (hours_between("hour_ts", "next_ts") - 1).alias("n_hours"),
    )
    return gaps.filter(F.col("n_hours") > 0)
