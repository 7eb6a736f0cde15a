"""Streaming jobs that ingest broker messages."""

from pyspark.sql import DataFrame

from wattloom.operators import messages, silences
from wattloom.sources.catalog import (
    BRONZE,
    DISTINCT_MESSAGES,
    DAILY_METER_ACTIVITY,
    LATEST_VALUES,
    MESSAGES,
    QUARANTINE,
    SILVER,
    TIERS,
)
from wattloom.sources.landing import Landing
from wattloom.sources.merges import append_new
from wattloom.sources.warehouse import Warehouse
from wattloom.streaming.runner import (
    run_batches,
    run_streaming_merge,
    start_append,
    await_queries,
)


def ingest_bronze(landing: Landing, warehouse: Warehouse) -> None:
    """Append subscribed messages to bronze, routing those with non-numeric payloads to the quarantine table."""
    stream = landing.stream(warehouse.spark, MESSAGES)
    await_queries(
        start_append(messages.to_bronze(stream), landing, warehouse, BRONZE),
        start_append(messages.quarantined(stream), landing, warehouse, QUARANTINE),
    )


def upsert_silver(landing: Landing, warehouse: Warehouse) -> None:
    """Upsert counter readings from landing zone messages into silver, bypassing the bronze table."""
    _merge_readings(
        messages.to_bronze(landing.stream(warehouse.spark, MESSAGES)),
        landing,
        warehouse,
        "messages",
    )


def promote_bronze(warehouse: Warehouse) -> None:
    """Upsert the bronze rows added since the last run into silver, without parsing them again."""
    bronze_source = Landing(warehouse.path(BRONZE))
    _merge_readings(
        bronze_source.stream(warehouse.spark, BRONZE),
        bronze_source,
        warehouse,
        "bronze",
    )


def _merge_readings(
    bronze_df: DataFrame, landing: Landing, warehouse: Warehouse, source_name: str
) -> None:
    readings = messages.to_silver(bronze_df, warehouse.table(TIERS).read())
    checkpoint = f"{warehouse.checkpoint(SILVER)}_from_{source_name}"
    run_streaming_merge(readings, landing, checkpoint, warehouse.table(SILVER))


def deduplicate_messages(landing: Landing, warehouse: Warehouse) -> None:
    """Append each distinct message once, however late its duplicates arrive. Files must land in arrival order."""
    table = warehouse.table(DISTINCT_MESSAGES)
    checkpoint = warehouse.checkpoint(DISTINCT_MESSAGES)
    table.ensure()
    stream = landing.stream(warehouse.spark, MESSAGES).drop("message_id")
    run_batches(
        stream,
        landing,
        checkpoint,
        lambda batch_df: append_new(table, messages.first_deliveries(batch_df)),
    )


def track_latest_values(landing: Landing, warehouse: Warehouse) -> None:
    """Maintain the latest value for each meter and metric."""
    spec = LATEST_VALUES
    metric_values = messages.to_bronze(landing.stream(warehouse.spark, MESSAGES))
    run_streaming_merge(
        metric_values, landing, warehouse.checkpoint(spec), warehouse.table(spec)
    )


def track_heard_hours(landing: Landing, warehouse: Warehouse) -> None:
    """Record the hours in which each meter sent a message, for use by ``get_current_reporting_gaps``."""
    spec = DAILY_METER_ACTIVITY
    activity_masks = silences.to_daily_activity_masks(
        landing.stream(warehouse.spark, MESSAGES)
    )
    run_streaming_merge(
        activity_masks, landing, warehouse.checkpoint(spec), warehouse.table(spec)
    )


def get_current_reporting_gaps(warehouse: Warehouse) -> DataFrame:
    return silences.silences(warehouse.table(DAILY_METER_ACTIVITY).read())
