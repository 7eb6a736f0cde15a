"""Streaming jobs that process counter readings."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import StreamingQueryProgress

from wattloom.functions.clock import HOUR
from wattloom.operators import counters, serving
from wattloom.settings import LATE_AFTER
from wattloom.sources.catalog import (
    BREACHES,
    CLOSED_HOURS,
    COUNTER_RANGES,
    FORECASTS,
    LIVE_GOLD,
    SILVER,
)
from wattloom.sources.landing import Landing
from wattloom.sources.merges import merge_batch, overwrite_partitions
from wattloom.sources.warehouse import Warehouse
from wattloom.streaming.runner import (
    run_batches,
    run_streaming_merge,
    start_append,
    await_queries,
)

log = logging.getLogger(__name__)

_LATENESS_OBSERVATION = "lateness"


@dataclass
class DroppedCounts:
    """Per-run counts of readings filtered out as late and aggregate rows dropped by the watermark."""

    late_readings: int = 0
    closed_rows: int = 0

    def count(self, progress: StreamingQueryProgress) -> None:
        n_late = (
            progress.observedMetrics[_LATENESS_OBSERVATION]["n_late"]
            if _LATENESS_OBSERVATION in progress.observedMetrics
            else 0
        )
        n_watermark_dropped = sum(
            state.numRowsDroppedByWatermark for state in progress.stateOperators
        )
        self.late_readings += n_late
        self.closed_rows += n_watermark_dropped
        if n_late or n_watermark_dropped:
            log.warning(
                "dropped %d late readings, and readings for %d closed rows; so far %s",
                n_late,
                n_watermark_dropped,
                self,
            )


def _drop_late_readings(readings: DataFrame) -> DataFrame:
    return readings.observe(
        _LATENESS_OBSERVATION, F.count_if(counters.is_late()).alias("n_late")
    ).filter(~counters.is_late())


def maintain_live_gold(landing: Landing, warehouse: Warehouse) -> int:
    """Upsert hourly consumption, including open hours. Return the number of late readings dropped in this run.

    Lateness is based on each reading's event and storage timestamps rather than a watermark, so the result
    doesn't depend on batch boundaries and one sender's clock skew can't make other meters' readings late.
    """
    ranges = counters.to_counter_ranges(
        _drop_late_readings(landing.stream(warehouse.spark, SILVER))
    )
    dropped = DroppedCounts()
    run_streaming_merge(
        ranges,
        landing,
        warehouse.checkpoint(LIVE_GOLD),
        warehouse.table(LIVE_GOLD),
        dropped.count,
    )
    return dropped.late_readings


def emit_closed_hours(landing: Landing, warehouse: Warehouse) -> DroppedCounts:
    """Append each hour's consumption exactly once, when no on-time reading can change it any more.

    Intended for consumers that can't handle updates, such as billing. As in gold, readings are assigned
    to hours by event time. Spark keeps state only for open windows, which the watermark closes. Readings
    must arrive in ``stored_at`` order; rows that fall behind the watermark are dropped and counted.
    """
    watermark_delay = f"{int((LATE_AFTER - HOUR).total_seconds()) + 1} seconds"
    readings = landing.stream(warehouse.spark, SILVER)
    # The global watermark is the minimum of a query's watermarks. This branch adds no rows, but caps it
    # at the storage time so that a sender's clock running ahead can't close windows early.
    watermark_cap = readings.select(
        F.least("reading_ts", "stored_at").alias("reading_ts")
    ).withWatermark("reading_ts", watermark_delay)
    hourly_consumption = (
        _drop_late_readings(readings)
        .withWatermark("reading_ts", watermark_delay)
        .unionByName(
            watermark_cap.filter(F.isnull("reading_ts")), allowMissingColumns=True
        )
        .groupBy(
            F.window("reading_ts", "1 hour"),
            "meter_id",
            "colour",
            "tariff_period",
            "tier_num",
        )
        .agg(*counters.consumption_aggregates())
        .withColumn("hour_ts", F.col("window.start"))
    )
    dropped = DroppedCounts()
    await_queries(
        start_append(hourly_consumption, landing, warehouse, CLOSED_HOURS),
        watch=dropped.count,
    )
    return dropped


def watch_interval_breaches(landing: Landing, warehouse: Warehouse) -> None:
    """Maintain the table of hours whose consumption is outside the forecast interval.

    Each micro-batch recomputes the affected hours, so a breach is removed when later
    readings bring its hour back within the interval.
    """
    ranges, breaches, forecasts = (
        warehouse.table(spec) for spec in (COUNTER_RANGES, BREACHES, FORECASTS)
    )
    breaches.ensure()

    def update_breaches(batch_df: DataFrame) -> None:
        affected_hours = merge_batch(ranges, batch_df)
        forecast_df = forecasts.read_periods(
            {hour // 100 for hour in affected_hours}
        ).filter(BREACHES.in_periods(affected_hours))
        overwrite_partitions(
            breaches,
            affected_hours,
            serving.interval_breaches(ranges.read_periods(affected_hours), forecast_df),
        )

    stream = counters.to_counter_ranges(landing.stream(warehouse.spark, SILVER)).select(
        *COUNTER_RANGES.columns
    )
    run_batches(stream, landing, warehouse.checkpoint(BREACHES), update_breaches)
