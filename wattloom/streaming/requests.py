"""Streaming jobs that process the forecast service's request records."""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from wattloom.operators import requests
from wattloom.sources.catalog import (
    FAILED_REQUESTS,
    REQUEST_ERRORS,
    REQUEST_LOG,
    REQUESTS,
)
from wattloom.sources.landing import Landing
from wattloom.sources.merges import append_new, overwrite_partitions
from wattloom.sources.warehouse import Warehouse
from wattloom.streaming.runner import run_batches

log = logging.getLogger(__name__)


def append_log(landing: Landing, warehouse: Warehouse) -> bool:
    """Append deduplicated requests to the log table and return whether the write succeeded.

    Monitoring must never crash its caller, so a failed write only logs a warning. The batch
    stays uncommitted and is retried on the next run.
    """
    records = requests.to_log_records(landing.stream(warehouse.spark, REQUESTS))
    table = warehouse.table(REQUEST_LOG)
    checkpoint = warehouse.checkpoint(REQUEST_LOG)
    try:
        table.ensure()
        run_batches(
            records,
            landing,
            checkpoint,
            lambda batch_df: append_new(table, batch_df.distinct()),
        )
    except (StreamingQueryException, Py4JJavaError, OSError) as error:
        log.warning("could not write the request log at %s: %s", table.path, error)
        return False
    return True


def count_errors(landing: Landing, warehouse: Warehouse) -> None:
    """Maintain counts of failed requests by hour and status.

    Failed requests are deduplicated and stored, and each micro-batch recomputes the affected days'
    counts from them, so duplicate records and replayed batches are never double-counted.
    """
    failures_table = warehouse.table(FAILED_REQUESTS)
    counts_table = warehouse.table(REQUEST_ERRORS)
    counts_table.ensure()

    def update_error_counts(batch_df: DataFrame) -> None:
        affected_days = append_new(failures_table, batch_df.distinct())
        overwrite_partitions(
            counts_table,
            affected_days,
            requests.error_counts(failures_table.read_periods(affected_days)),
        )

    failed_requests = requests.filter_failed_requests(
        landing.stream(warehouse.spark, REQUESTS)
    )
    run_batches(
        failed_requests,
        landing,
        warehouse.checkpoint(REQUEST_ERRORS),
        update_error_counts,
    )
