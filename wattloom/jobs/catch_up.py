"""Outage recovery: process the message backlog through the bronze, silver and gold layers."""

import logging
from dataclasses import asdict, dataclass, replace
from datetime import datetime

from wattloom.jobs.forecasting import ForecastRun, issue_forecasts
from wattloom.jobs.gold import recompute_hours
from wattloom.jobs.together import together
from wattloom.sources.catalog import BRONZE, GOLD, QUARANTINE, SILVER
from wattloom.sources.landing import Landing
from wattloom.sources.warehouse import Warehouse
from wattloom.streaming.ingest import ingest_bronze, promote_bronze
from wattloom.streaming.runner import read_appended

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LayerCounts:
    bronze: int
    quarantine: int
    silver: int
    gold: int


def catch_up(landing: Landing, warehouse: Warehouse) -> LayerCounts:
    """Process all landed messages through bronze, silver and gold, and return row counts per layer.

    Both streams resume from their checkpoints and gold is recomputed wherever silver has
    changed, so the job is safe to restart after an interruption at any point.
    """
    ingest_bronze(replace(landing, interval=None), warehouse)
    promote_bronze(warehouse)
    recompute_hours(warehouse)
    counts = LayerCounts(
        *together(
            warehouse.spark,
            lambda: read_appended(warehouse, BRONZE).count(),
            lambda: read_appended(warehouse, QUARANTINE).count(),
            lambda: warehouse.table(SILVER).read().count(),
            lambda: warehouse.table(GOLD).read().count(),
        )
    )
    log.info("rows after catching up: %s", asdict(counts))
    return counts


def catch_up_and_forecast(
    landing: Landing, warehouse: Warehouse, run_time: datetime
) -> ForecastRun:
    """Process the backlog, then issue new forecasts from the updated gold table."""
    catch_up(landing, warehouse)
    return issue_forecasts(warehouse, run_time)
