"""The warehouse directory that stores tables and streaming checkpoints."""

from pyspark.sql import SparkSession

from wattloom.sources.folders import create_scratch_folder
from wattloom.sources.snapshot import snapshot_path
from wattloom.sources.spec import TableSpec
from wattloom.sources.table import Table


class Warehouse:
    """Tables stored under ``root``. ``origins`` maps table names to the Parquet data that seeds them."""

    def __init__(
        self, spark: SparkSession, root: str, origins: dict[str, str] | None = None
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._origins = origins or {}

    @classmethod
    def scratch(
        cls, spark: SparkSession, data_dir: str = "", *seed_specs: TableSpec
    ) -> "Warehouse":
        """Create an isolated warehouse, seeded from a snapshot's tables, that lasts until the application exits."""
        origins = {spec.name: snapshot_path(data_dir, spec) for spec in seed_specs}
        return cls(spark, create_scratch_folder(spark, "warehouse"), origins)

    def path(self, spec: TableSpec) -> str:
        return f"{self.root}/{spec.name}"

    def table(self, spec: TableSpec) -> Table:
        return Table(self.spark, self.path(spec), spec, self._origins.get(spec.name))

    def checkpoint(self, spec: TableSpec) -> str:
        """Return the checkpoint location of the stream that writes to the table."""
        return f"{self.root}/checkpoints/{spec.name}"
