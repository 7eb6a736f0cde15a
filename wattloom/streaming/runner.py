"""Helpers for starting streaming queries and awaiting their termination."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from wattloom.session import MICROSECOND_TIMESTAMPS, overridden
from wattloom.sources.landing import Landing
from wattloom.sources.merges import merge_batch
from wattloom.sources.spec import TableSpec
from wattloom.sources.table import Table
from wattloom.sources.warehouse import Warehouse

ProgressCallback = Callable[[StreamingQueryProgress], None]


def await_queries(
    *queries: StreamingQuery, watch: ProgressCallback | None = None
) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error.

    ``watch`` is called once with the progress of each completed micro-batch.
    """
    last_reported_batch_ids = dict.fromkeys(queries, -1)
    try:
        running = list(queries)
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=5)
            ]
            for query in queries if watch else ():
                for progress in query.recentProgress:
                    if (
                        "addBatch" in progress.durationMs
                        and progress.batchId > last_reported_batch_ids[query]
                    ):
                        last_reported_batch_ids[query] = progress.batchId
                        watch(progress)
    finally:
        for query in queries:
            if query.isActive:
                query.stop()


def run_batches(
    stream: DataFrame,
    landing: Landing,
    checkpoint: str,
    process_batch: Callable[[DataFrame], object],
    watch: ProgressCallback | None = None,
) -> None:
    """Call ``process_batch`` on each micro-batch.

    The callback must be idempotent, because an unfinished batch is replayed on restart. Spark can't push
    column pruning or filters from the callback down to the scan, so select and filter on the stream.
    """
    writer = stream.writeStream.foreachBatch(
        lambda batch_df, _: process_batch(batch_df)
    )
    await_queries(
        writer.option("checkpointLocation", checkpoint)
        .trigger(**landing.trigger)
        .start(),
        watch=watch,
    )


def run_streaming_merge(
    stream: DataFrame,
    landing: Landing,
    checkpoint: str,
    table: Table,
    watch: ProgressCallback | None = None,
) -> None:
    """Upsert a stream into a table, combining new and existing rows with the table's merge rule."""
    table.ensure()
    run_batches(
        stream,
        landing,
        checkpoint,
        lambda batch_df: merge_batch(table, batch_df),
        watch,
    )


def start_append(
    stream: DataFrame, landing: Landing, warehouse: Warehouse, spec: TableSpec
) -> StreamingQuery:
    """Append a stream through Spark's file sink, which commits every batch exactly once."""
    writer = (
        spec.conform(stream).withColumn(spec.period_name, spec.period()).writeStream
    )
    writer = writer.partitionBy(spec.period_name).option(
        "checkpointLocation", warehouse.checkpoint(spec)
    )
    with overridden(warehouse.spark, *MICROSECOND_TIMESTAMPS):
        return (
            writer.format(spec.file_format)
            .trigger(**landing.trigger)
            .start(warehouse.path(spec))
        )


def read_appended(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    """Read the committed rows of a table written by ``start_append``."""
    reader = warehouse.spark.read.format(spec.file_format).schema(spec.schema)
    return reader.load(warehouse.path(spec)).select(*spec.columns)
