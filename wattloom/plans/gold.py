"""Queries that build, validate and aggregate hourly consumption."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from wattloom.functions.clock import as_utc
from wattloom.jobs import catch_up, gold, stored_query, validation
from wattloom.operators import consumption, counters
from wattloom.plans import GOLD_END, SILVER_END
from wattloom.settings import REFRESH_HOURS
from wattloom.sources.catalog import (
    CLOSED_HOURS,
    GOLD,
    LIVE_GOLD,
    MESSAGES,
    SILVER,
    TIERS,
)
from wattloom.sources.snapshot import read_snapshot, snapshot_as_landing_zone
from wattloom.sources.warehouse import Warehouse
from wattloom.streaming.consumption import emit_closed_hours, maintain_live_gold
from wattloom.streaming.runner import read_appended

REFRESH_TIME = GOLD_END + timedelta(hours=2, minutes=5)
ROLLUP_TIME = SILVER_END + timedelta(minutes=5)


def refresh_gold_trailing(
    spark: SparkSession, data_dir: str, run_time: datetime = REFRESH_TIME
) -> DataFrame:
    """Run one hourly refresh, recomputing the trailing three hours, and return the gold table."""
    warehouse = Warehouse.scratch(spark, data_dir, SILVER, GOLD)
    gold.refresh_trailing(warehouse, run_time)
    return warehouse.table(GOLD).read()


def catch_up_messages_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the full message backlog through bronze and silver, and return the updated gold table."""
    warehouse = Warehouse.scratch(spark, data_dir, TIERS, SILVER, GOLD)
    catch_up.catch_up(snapshot_as_landing_zone(data_dir, MESSAGES), warehouse)
    return warehouse.table(GOLD).read()


def gold_full_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the gold table from all silver readings and return it."""
    return gold.rebuild(Warehouse.scratch(spark, data_dir, SILVER))


def gold_duplicate_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the gold table and return it."""
    return gold.repair_duplicates(Warehouse.scratch(spark, data_dir, GOLD)).rows


def stored_query_rollup(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = ROLLUP_TIME,
    hours: int = REFRESH_HOURS,
) -> DataFrame:
    """Run the stored consumption rollup query for the trailing ``hours`` and return its persisted result."""
    warehouse = Warehouse.scratch(spark, data_dir, SILVER)
    parameters = {"run_time": as_utc(run_time), "hours": hours}
    return stored_query.run_stored_query(warehouse, "trailing_rollup", parameters).rows


def stream_gold_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the readings, dropping late data, and return hourly consumption up to the open window."""
    warehouse = Warehouse.scratch(spark)
    maintain_live_gold(snapshot_as_landing_zone(data_dir, SILVER), warehouse)
    return warehouse.table(LIVE_GOLD).read().select(*GOLD.columns)


def stream_closed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the readings and return the hourly windows finalized by the watermark."""
    warehouse = Warehouse.scratch(spark)
    emit_closed_hours(snapshot_as_landing_zone(data_dir, SILVER), warehouse)
    return read_appended(warehouse, CLOSED_HOURS)


def check_gold_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find data contract violations in gold: missing or negative values, duplicate keys and invalid tiers."""
    return validation.check_gold(
        Warehouse.scratch(spark, data_dir, GOLD, TIERS)
    ).findings


def gold_counter_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly consumption as counter deltas between successive reported hours, so no energy is missed."""
    return counters.hourly_deltas(read_snapshot(spark, data_dir, SILVER))


def gold_energy_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter's daily energy that falls between hourly windows and is therefore missing from gold."""
    return counters.energy_between_hours(read_snapshot(spark, data_dir, SILVER))


def counter_resets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find counter decreases and flag whether the counter recovered at the next reading."""
    return counters.find_counter_decreases(read_snapshot(spark, data_dir, SILVER))


def gold_late_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours with readings that arrived after their last refresh, and the consumption missing from gold."""
    return counters.find_late_hours(read_snapshot(spark, data_dir, SILVER))


def daily_tariff_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter's daily consumption and its shares by tariff colour and period."""
    return consumption.daily_by_tariff(
        read_snapshot(spark, data_dir, GOLD), read_snapshot(spark, data_dir, TIERS)
    )


def fleet_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fleet load curve, with the highest-consuming meter for each hour."""
    return consumption.fleet_load(
        consumption.hourly_totals(read_snapshot(spark, data_dir, GOLD))
    )


def approx_fleet_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of meter consumption by hour of day using sketches."""
    return consumption.load_profile(
        consumption.hourly_totals(read_snapshot(spark, data_dir, GOLD))
    )
