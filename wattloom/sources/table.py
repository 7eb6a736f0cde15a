"""A versioned table of Spark-written files with atomic commits.

Overwriting partitions in place loses rows if the job fails between the delete and the rename.
Instead, each change is staged in a new folder and committed by writing a small JSON manifest that
maps each period (time partition) to its current folders. Nothing is ever overwritten or deleted, so
a failed job leaves the previous version intact and concurrent readers keep a consistent snapshot.

    TABLE/files/ID/period=20250216/part-...parquet
    TABLE/versions/000000000003.json
"""

import json
import math
import uuid
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.functions.clock import as_utc
from wattloom.session import MICROSECOND_TIMESTAMPS, overridden, get_shuffle_partitions
from wattloom.sources.folders import Location
from wattloom.sources.spec import TableSpec

# Maps each period to its folders. Managed folders are relative to the table; external ones are full URIs.
PartitionFolders = dict[int, list[str]]

_MANAGED_PREFIX = "files/"
# A task writes one file per period in its data. Beyond this many, the files become too small.
_FILES_PER_TASK = 12


def only(folders: PartitionFolders, periods: Collection[int]) -> PartitionFolders:
    """Filter the folder mapping to the given periods."""
    return {period: names for period, names in folders.items() if period in periods}


@dataclass(frozen=True)
class TableVersion:
    """A committed table version. ``gained`` lists the periods to which the commit added folders."""

    number: int
    folders: PartitionFolders
    columns: dict[str, str]
    gained: Collection[int] = ()


class Table:
    """A versioned table that supports a single writer at a time.

    If ``origin`` points to existing Parquet data, the table starts as a copy-on-write clone of it.
    Partitions that no job has changed are still read from the origin, which is never modified.
    """

    def __init__(
        self, spark: SparkSession, path: str, spec: TableSpec, origin: str | None = None
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.spec = spec
        self._origin = origin
        self._known: TableVersion | None = None

    def exists(self) -> bool:
        return self._latest() is not None

    def ensure(self) -> TableVersion:
        """Create the table if needed, add any missing columns from the spec, and return the current version."""
        version = self._latest()
        if version is None:
            return self.publish(TableVersion(0, {}, {}), self._adopted_folders())
        return self.publish(version)

    def read(
        self,
        since: datetime | None = None,
        until: datetime | None = None,
        missing_ok: bool = False,
    ) -> DataFrame:
        """Read the rows in the range ``[since, until)``. Other partitions are pruned before file listing."""
        version = self._latest()
        if version:
            df = self.scan(
                only(version.folders, self.periods_between(version, since, until))
            )
        elif self._origin:
            df = self._reader().parquet(self._origin)
        elif missing_ok:
            df = self.spec.no_rows(self.spark)
        else:
            raise FileNotFoundError(f"there is no table at {self.path}")
        if since:
            df = df.filter(self.spec.instant() >= as_utc(since))
        if until:
            df = df.filter(self.spec.instant() < as_utc(until))
        return df

    def read_periods(self, periods: Collection[int]) -> DataFrame:
        """Read the given periods, creating the table if it does not exist."""
        return self.scan(only(self.ensure().folders, periods))

    def periods_between(
        self, version: TableVersion, since: datetime | None, until: datetime | None
    ) -> set[int]:
        """Return the version's periods that overlap the range ``[since, until)``."""
        first = self.spec.period_of(since) if since else float("-inf")
        last = (
            self.spec.period_of(until - timedelta.resolution) if until else float("inf")
        )
        return {period for period in version.folders if first <= period <= last}

    def periods_of(self, df: DataFrame) -> set[int]:
        """Collect the distinct periods in ``df``. The result is bounded by the time span, not the row count."""
        return {row[0] for row in df.select(self.spec.period()).distinct().collect()}

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table. ``df`` may be derived from the table itself."""
        version = self._latest() or TableVersion(0, {}, {})
        self.publish(version, self.stage(df), replacing=version.folders)

    def stage(self, df: DataFrame, n_periods: int | None = None) -> PartitionFolders:
        """Write ``df`` to a new folder, which is invisible to readers until it is committed.

        Rows are first repartitioned by period to avoid small files. If the number of periods is known,
        each gets an equal number of hash buckets, which adaptive query execution splits or coalesces.
        Otherwise range partitioning samples the data and gives each period tasks in proportion to its rows.
        """
        df = self._with_period(df)
        if self.spec.time_column is None:
            return self._write(df)
        if not n_periods:
            return self._write(
                df.repartitionByRange(
                    self.spec.period_name, df.columns[0], self.spec.time_column
                )
            )
        n_buckets = math.ceil(
            _FILES_PER_TASK * get_shuffle_partitions(self.spark) / n_periods
        )
        bucketed_df = df.withColumn(
            "lane", F.pmod(F.hash(df.columns[0]), F.lit(n_buckets))
        )
        return self._write(
            bucketed_df.hint("rebalance", self.spec.period_name, "lane").drop("lane")
        )

    def stage_spread(self, df: DataFrame, n_periods: int) -> PartitionFolders:
        """Stage data that is already well partitioned, skipping the shuffle unless it spans too many periods."""
        if n_periods > _FILES_PER_TASK:
            return self.stage(df)
        return self._write(self._with_period(df)) if n_periods else {}

    def publish(
        self,
        base: TableVersion,
        *added: PartitionFolders,
        replacing: Collection[int] = (),
    ) -> TableVersion:
        """Commit a version on top of ``base`` that drops the ``replacing`` periods and adds the ``added`` folders.

        Raises ``FileExistsError`` if another writer has committed since ``base``.
        """
        folders = only(base.folders, base.folders.keys() - replacing)
        columns = base.columns | self.spec.columns
        for staged in added:
            for period, names in staged.items():
                folders[period] = folders.get(period, []) + names
        if (folders, columns) == (base.folders, base.columns):
            return base
        written_periods = sorted(set().union(*added))
        manifest = json.dumps(
            {
                "columns": columns,
                "periods": sorted(folders.items()),
                "gained": written_periods,
            }
        )
        Location(self.spark, self._version_path(base.number + 1)).create_text(manifest)
        self._known = TableVersion(base.number + 1, folders, columns, written_periods)
        return self._known

    def scan(self, folders: PartitionFolders) -> DataFrame:
        """Read the given folders, committed or not. The merge rule applies only to periods with multiple folders."""
        fragmented_periods = {
            period for period, names in folders.items() if len(names) > 1
        }
        if not fragmented_periods or not self.spec.merge_rule:
            return self._files(folders)
        merged_df = self.spec.combine(self._files(only(folders, fragmented_periods)))
        return self._files(
            only(folders, folders.keys() - fragmented_periods)
        ).unionByName(merged_df)

    def n_bytes(self, folder: str, period: int) -> float:
        """Return the size of a partition folder in bytes, or infinity for an external folder."""
        if not folder.startswith(_MANAGED_PREFIX):
            return math.inf
        return Location(self.spark, self._period_path(folder, period)).n_bytes()

    def _files(self, folders: PartitionFolders) -> DataFrame:
        managed_paths = []
        periods_by_origin = defaultdict(list)
        for period, names in folders.items():
            for name in names:
                if name.startswith(_MANAGED_PREFIX):
                    managed_paths.append(self._period_path(name, period))
                else:
                    periods_by_origin[name].append(period)
        dfs = [
            self._reader().parquet(origin).filter(self.spec.in_periods(periods))
            for origin, periods in periods_by_origin.items()
        ]
        if managed_paths:
            dfs.append(self._reader().format(self.spec.file_format).load(managed_paths))
        return (
            reduce(DataFrame.unionByName, dfs) if dfs else self.spec.no_rows(self.spark)
        )

    def superseded_paths(self) -> list[str]:
        """List old manifests and folders unused by the current version, for the storage retention policy to expire.

        In-progress writes are included, so expire only paths that have been listed for longer than any job runs.
        """
        version = self.ensure()
        active_paths = {
            self._period_path(name, period)
            for period, names in version.folders.items()
            for name in names
        }
        write_ids = Location(self.spark, f"{self.path}/{_MANAGED_PREFIX}").names()
        written_paths = {
            self._period_path(_MANAGED_PREFIX + write_id, period)
            for write_id in write_ids
            for period in self._periods_in(_MANAGED_PREFIX + write_id)
        }
        old_manifests = [
            self._version_path(number)
            for number in self._version_numbers()
            if number < version.number
        ]
        return sorted([*(written_paths - active_paths), *old_manifests])

    def _with_period(self, df: DataFrame) -> DataFrame:
        null_time_error = F.raise_error(
            f"{self.spec.name}: a row lacks its {self.spec.time_column}"
        )
        return self.spec.conform(df).withColumn(
            self.spec.period_name, F.coalesce(self.spec.period(), null_time_error)
        )

    def _write(self, df: DataFrame) -> PartitionFolders:
        folder = f"{_MANAGED_PREFIX}{uuid.uuid4().hex}"
        writer = df.write.format(self.spec.file_format).options(
            ignoreNullFields=False, timeZone="UTC"
        )
        with overridden(df.sparkSession, *MICROSECOND_TIMESTAMPS):
            writer.partitionBy(self.spec.period_name).save(f"{self.path}/{folder}")
        return {period: [folder] for period in self._periods_in(folder)}

    def _periods_in(self, folder: str) -> list[int]:
        names = Location(self.spark, f"{self.path}/{folder}").names()
        return [
            int(name.partition("=")[2])
            for name in names
            if name.startswith(self.spec.period_name)
        ]

    def _period_path(self, folder: str, period: int) -> str:
        return f"{self.path}/{folder}/{self.spec.period_name}={period}"

    def _version_path(self, number: int) -> str:
        return f"{self.path}/versions/{number:012d}.json"

    def _version_numbers(self) -> list[int]:
        names = Location(self.spark, f"{self.path}/versions").names()
        return [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]

    def _reader(self):
        return self.spark.read.schema(self.spec.schema).option("mode", "FAILFAST")

    def _adopted_folders(self) -> PartitionFolders:
        if self._origin is None:
            return {}
        uri = Location(self.spark, self._origin).uri()
        return {
            period: [uri] for period in self.periods_of(self._reader().parquet(uri))
        }

    def _is_newest(self, number: int) -> bool:
        current_path, next_path = (
            Location(self.spark, self._version_path(n)) for n in (number, number + 1)
        )
        return current_path.exists() and not next_path.exists()

    def _latest(self) -> TableVersion | None:
        # A stream commits a version per micro-batch, so reuse the cached one to avoid listing them all again.
        if self._known and self._is_newest(self._known.number):
            return self._known
        if number := max(self._version_numbers(), default=None):
            manifest = json.loads(
                Location(self.spark, self._version_path(number)).read_text()
            )
            self._known = TableVersion(
                number,
                dict(manifest["periods"]),
                manifest["columns"],
                manifest.get("gained", ()),
            )
        return self._known
