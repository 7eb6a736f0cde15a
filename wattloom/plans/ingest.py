"""Queries over broker messages."""

from pyspark.sql import DataFrame, SparkSession

from wattloom.operators import messages
from wattloom.sources.catalog import (
    BRONZE,
    DISTINCT_MESSAGES,
    LATEST_VALUES,
    MESSAGES,
    SILVER,
    TIERS,
)
from wattloom.sources.snapshot import read_snapshot, snapshot_as_landing_zone
from wattloom.sources.warehouse import Warehouse
from wattloom.streaming import ingest
from wattloom.streaming.runner import read_appended


def ingest_bronze_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream messages into the bronze and quarantine tables and return the bronze table."""
    warehouse = Warehouse.scratch(spark)
    ingest.ingest_bronze(snapshot_as_landing_zone(data_dir, MESSAGES), warehouse)
    return read_appended(warehouse, BRONZE)


def upsert_silver_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the message stream into silver and return one counter value per meter, timestamp and tier."""
    warehouse = Warehouse.scratch(spark, data_dir, TIERS, SILVER)
    ingest.upsert_silver(snapshot_as_landing_zone(data_dir, MESSAGES), warehouse)
    return warehouse.table(SILVER).read().drop("message_id")


def stream_deduplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered messages in the stream and return the distinct messages."""
    warehouse = Warehouse.scratch(spark)
    ingest.deduplicate_messages(snapshot_as_landing_zone(data_dir, MESSAGES), warehouse)
    return warehouse.table(DISTINCT_MESSAGES).read()


def stream_latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream messages and return the latest value for each meter and metric."""
    warehouse = Warehouse.scratch(spark)
    ingest.track_latest_values(snapshot_as_landing_zone(data_dir, MESSAGES), warehouse)
    return (
        warehouse.table(LATEST_VALUES)
        .read()
        .select("meter_id", "metric", "metric_value", "sent_at", "message_id")
    )


def stream_meter_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream messages and return each meter's reporting gaps (consecutive hours with no messages)."""
    warehouse = Warehouse.scratch(spark)
    ingest.track_heard_hours(snapshot_as_landing_zone(data_dir, MESSAGES), warehouse)
    return ingest.get_current_reporting_gaps(warehouse)


def quarantined_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages on subscribed topics with a missing or non-numeric payload."""
    return messages.quarantined(read_snapshot(spark, data_dir, MESSAGES))


def ingest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages by ingestion outcome per meter and day, so that every message is accounted for."""
    return messages.reconcile(
        read_snapshot(spark, data_dir, MESSAGES), read_snapshot(spark, data_dir, TIERS)
    )


def unmapped_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the bronze metrics excluded from silver because they have no matching tariff tier."""
    bronze = messages.to_bronze(read_snapshot(spark, data_dir, MESSAGES))
    return messages.unmapped_metrics(bronze, read_snapshot(spark, data_dir, TIERS))
