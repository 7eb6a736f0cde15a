"""Readers for snapshots: read-only folders with one Parquet file or folder per table, named ``NAME.parquet``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wattloom.functions.clock import DAY, floor_hour
from wattloom.settings import HISTORY_DAYS
from wattloom.sources.catalog import GOLD, REQUEST_LOG, REQUESTS
from wattloom.sources.landing import Landing
from wattloom.sources.spec import TableSpec
from wattloom.sources.table import Table


def snapshot_path(data_dir: str, spec: TableSpec) -> str:
    return f"{str(data_dir).rstrip('/')}/{spec.name}.parquet"


def read_snapshot(
    spark: SparkSession,
    data_dir: str,
    spec: TableSpec,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Read a snapshot table, or its current version if ``data_dir`` is a warehouse, optionally filtered by time."""
    warehouse_spec = REQUEST_LOG if spec == REQUESTS else spec
    table = Table(spark, f"{data_dir}/{warehouse_spec.name}", warehouse_spec)
    if not table.exists():
        table = Table(spark, table.path, spec, origin=snapshot_path(data_dir, spec))
    return table.read(since, until).select(*spec.columns)


def read_recent_gold(
    spark: SparkSession, data_dir: str, run_time: datetime, days: float = HISTORY_DAYS
) -> DataFrame:
    """Read the ``days`` of gold data before the run hour. Warehouse partitions are pruned before file listing."""
    until = floor_hour(run_time)
    return read_snapshot(spark, data_dir, GOLD, until - days * DAY, until)


def snapshot_as_landing_zone(data_dir: str, spec: TableSpec) -> Landing:
    """Expose a snapshot table as a landing zone for streaming reads."""
    return Landing(snapshot_path(data_dir, spec))
