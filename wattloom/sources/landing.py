"""Streaming file source for a landing zone."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wattloom.sources.folders import Location
from wattloom.sources.spec import TableSpec


@dataclass(frozen=True)
class Landing:
    """Location and trigger settings for Parquet or JSON files written by a broker bridge or log shipper.

    Without a trigger ``interval`` such as '1 minute', the stream processes all available files and stops.
    ``batch_bytes`` splits a backlog into micro-batches without skipping any data.
    """

    path: str
    file_format: str = "parquet"
    batch_bytes: int = 256 * 2**30
    interval: str | None = None

    @property
    def trigger(self) -> dict:
        return (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )

    def stream(self, spark: SparkSession, spec: TableSpec) -> DataFrame:
        """Stream files with the declared schema. Naive timestamps are read as UTC; malformed files fail the query."""
        path = str(self.path)
        if Location(spark, path).is_file():
            # The file source requires a folder or a glob, so match a single file with a glob.
            folder, separator, name = path.rpartition("/")
            path = f"{folder}{separator}{{{name}}}"
        reader = (
            spark.readStream.format(self.file_format)
            .schema(spec.schema)
            .options(mode="FAILFAST", timeZone="UTC")
        )
        # By default, Spark silently skips files more than a week older than the newest one it has seen.
        return reader.options(
            maxBytesPerTrigger=self.batch_bytes, maxFileAge="36500d"
        ).load(path)
