"""Queries that monitor the forecast service. Duplicate request records are counted once."""

from pyspark.sql import DataFrame, SparkSession

from wattloom.operators import requests
from wattloom.sources.catalog import FORECASTS, REQUEST_ERRORS, REQUEST_LOG, REQUESTS
from wattloom.sources.snapshot import read_snapshot, snapshot_as_landing_zone
from wattloom.sources.warehouse import Warehouse
from wattloom.streaming.requests import append_log, count_errors


def append_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream request records into the log table and return the table."""
    warehouse = Warehouse.scratch(spark)
    append_log(snapshot_as_landing_zone(data_dir, REQUESTS), warehouse)
    return warehouse.table(REQUEST_LOG).read()


def stream_request_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream request records and return error counts by hour and status code."""
    warehouse = Warehouse.scratch(spark)
    count_errors(snapshot_as_landing_zone(data_dir, REQUESTS), warehouse)
    return warehouse.table(REQUEST_ERRORS).read()


def request_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request counts, error rates and exact latency percentiles by hour and path."""
    return requests.hourly_rollup(read_snapshot(spark, data_dir, REQUESTS))


def approx_request_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles by day and path using sketches."""
    return requests.daily_latency(read_snapshot(spark, data_dir, REQUESTS))


def approx_distinct_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily distinct counts of client IPs and meters, plus the cumulative distinct IP count."""
    return requests.estimate_distinct_callers(read_snapshot(spark, data_dir, REQUESTS))


def answer_forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected response to each forecast request, using the forecasts available at request time."""
    return requests.audit_forecast_requests(
        read_snapshot(spark, data_dir, REQUESTS),
        read_snapshot(spark, data_dir, FORECASTS),
    )
