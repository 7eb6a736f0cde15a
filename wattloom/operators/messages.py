"""Transform broker messages into bronze and silver rows. The row-wise transformations also work on streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.functions import topics
from wattloom.functions.clock import utc_day
from wattloom.functions.evaluation import with_column_evaluated_once
from wattloom.functions.numbers import finite_or_null
from wattloom.operators.skew import broadcast_if_small
from wattloom.sources.catalog import BRONZE, DISTINCT_MESSAGES, QUARANTINE, SILVER


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add ``subscribed``, ``metric`` and ``metric_value``, which is null for an invalid payload."""
    parsed = with_column_evaluated_once(
        messages, "metric_value", topics.parse_numeric_payload("payload")
    )
    return parsed.withColumns(
        {
            "subscribed": topics.is_subscribed("topic"),
            "metric": topics.extract_metric_name("topic"),
            "metric_value": finite_or_null("metric_value"),
        }
    )


def to_bronze(messages: DataFrame) -> DataFrame:
    """Convert subscribed messages with a numeric payload to bronze rows, keeping duplicates."""
    valid_messages = parse_messages(messages).filter(
        F.col("subscribed") & F.isnotnull("metric_value")
    )
    return valid_messages.select(*BRONZE.columns)


def quarantined(messages: DataFrame) -> DataFrame:
    """Return subscribed messages with an invalid payload, unmodified, with the rejection reason."""
    invalid_messages = parse_messages(messages).filter(
        F.col("subscribed") & F.isnull("metric_value")
    )
    reason = F.when(topics.is_blank("payload"), "no_payload").otherwise("not_numeric")
    return invalid_messages.withColumn("reason", reason).select(*QUARANTINE.columns)


def to_silver(bronze: DataFrame, tiers: DataFrame) -> DataFrame:
    """Convert bronze rows whose metric is a tariff tier counter to silver rows."""
    renames = {
        "sent_at": "reading_ts",
        "metric_value": "energy_kwh",
        "received_at": "stored_at",
    }
    return (
        bronze.join(broadcast_if_small(tiers), "metric")
        .withColumnsRenamed(renames)
        .select(*SILVER.columns)
    )


def first_deliveries(messages: DataFrame) -> DataFrame:
    """Deduplicate messages, keeping the earliest received time of each."""
    return messages.groupBy(*DISTINCT_MESSAGES.key).agg(
        F.min("received_at").alias("first_received")
    )


def reconcile(messages: DataFrame, tiers: DataFrame) -> DataFrame:
    """Count messages by route, and the number of duplicates, per meter and day."""
    route = (
        F.when(~F.col("subscribed"), "unsubscribed")
        .when(F.isnull("metric_value"), "quarantined")
        .when(F.isnotnull("tier_num"), "counter")
        .otherwise("bronze_only")
    )
    enriched = parse_messages(messages).join(
        broadcast_if_small(tiers), "metric", "left"
    )
    # Duplicates of a message are identical, so each message_id forms exactly one group.
    message_counts = enriched.groupBy(
        "meter_id",
        utc_day("received_at").alias("received_day"),
        "message_id",
        route.alias("route"),
    ).agg(F.count("*").alias("n_copies"))
    route_counts = [
        F.sum(F.when(F.col("route") == name, F.col("n_copies")).otherwise(0)).alias(
            f"n_{name}"
        )
        for name in ("unsubscribed", "quarantined", "counter", "bronze_only")
    ]
    return message_counts.groupBy("meter_id", "received_day").agg(
        F.sum("n_copies").alias("n_rows"),
        *route_counts,
        F.sum(F.col("n_copies") - 1).alias("n_repeats"),
    )


def unmapped_metrics(bronze: DataFrame, tiers: DataFrame) -> DataFrame:
    """Compute summary statistics for each bronze metric that isn't mapped to a tariff tier."""
    return (
        bronze.join(broadcast_if_small(tiers), "metric", "left_anti")
        .groupBy("metric")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("meter_id").alias("n_meters"),
            F.min("sent_at").alias("first_sent"),
            F.max("sent_at").alias("last_sent"),
            F.min("metric_value").alias("min_value"),
            F.max("metric_value").alias("max_value"),
        )
    )
