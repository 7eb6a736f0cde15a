"""Maintenance jobs for the gold table."""

import logging
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.functions.clock import DAY, HOUR, as_utc, floor_hour, midnight
from wattloom.operators import consumption, counters
from wattloom.settings import REFRESH_HOURS
from wattloom.sources.catalog import GOLD, SILVER
from wattloom.sources.changes import changed_rows
from wattloom.sources.folders import materialize
from wattloom.sources.merges import overwrite_since, upsert
from wattloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_METER_HOUR_KEY = ("meter_id", "hour_ts")


@dataclass(frozen=True)
class RefreshResult:
    cutoff: datetime
    n_removed: int
    n_inserted: int


@dataclass(frozen=True)
class RepairResult:
    rows: DataFrame
    n_removed: int


def refresh_trailing(
    warehouse: Warehouse, run_time: datetime, lookback_hours: int = REFRESH_HOURS
) -> RefreshResult:
    """Recompute the trailing window from the readings stored as of ``run_time``.

    The cutoff is aligned to an hour boundary. A mid-hour cutoff would keep that hour's existing
    row and add a second, partial one.
    """
    gold = warehouse.table(GOLD)
    cutoff = floor_hour(run_time) - lookback_hours * HOUR
    gold.ensure()
    n_removed = gold.read(since=cutoff).count()
    readings = (
        warehouse.table(SILVER)
        .read(since=cutoff)
        .filter(F.col("stored_at") <= as_utc(run_time))
    )
    overwrite_since(gold, cutoff, counters.hourly_consumption(readings))
    result = RefreshResult(cutoff, n_removed, gold.read(since=cutoff).count())
    log.info(
        "gold from %s: %d rows removed, %d inserted",
        cutoff,
        result.n_removed,
        result.n_inserted,
    )
    return result


def recompute_hours(warehouse: Warehouse) -> int:
    """Upsert hourly consumption from silver, including late readings. Returns the upserted row count.

    The update is incremental: only hours that changed in silver since the last call are read.
    """
    with changed_rows(warehouse.table(SILVER), warehouse.checkpoint(GOLD)) as readings:
        hourly_rows = materialize(counters.hourly_consumption(readings), "hours")
        return upsert(warehouse.table(GOLD), hourly_rows, on=_METER_HOUR_KEY)


def rebuild(
    warehouse: Warehouse, first_day: date | None = None, last_day: date | None = None
) -> DataFrame:
    """Recompute every meter-hour that has readings in silver, optionally within a date range.

    All other hours are preserved, so gold retains history that is no longer in silver. Returns the
    rebuilt rows, including ``n_readings``.
    """
    gold = warehouse.table(GOLD.extended(n_readings="bigint"))
    readings = warehouse.table(SILVER).read(
        first_day and midnight(first_day), last_day and midnight(last_day) + DAY
    )
    if not gold.ensure().folders:
        gold.overwrite(counters.hourly_consumption(readings))
        return gold.read()
    hourly_rows = materialize(counters.hourly_consumption(readings), "hours")
    upsert(gold, hourly_rows, on=_METER_HOUR_KEY)
    return hourly_rows


def repair_duplicates(warehouse: Warehouse) -> RepairResult:
    """Deduplicate gold by key, recording each key's original row count in ``n_copies``."""
    gold = warehouse.table(GOLD.extended(n_copies="bigint"))
    gold.overwrite(consumption.deduplicate_gold(gold.read()))
    rows = gold.read()
    n_removed = rows.agg(F.sum(F.col("n_copies") - 1)).first()[0] or 0
    log.info("gold repair: %d rows removed", n_removed)
    return RepairResult(rows, n_removed)
