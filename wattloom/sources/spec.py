"""Table specification: schema, constraints and time partitioning."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.functions import clock


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, constraints and partitioning.

    Rows are partitioned by *period*: the UTC day or hour of ``time_column``, encoded as an integer like
    20250216 or 2025021605. Reads prune and writes replace whole partitions. A table
    without a time column has a single partition, 0.

    A table with a ``merge_rule`` is merge-on-read: it may store several rows per key, which the rule reduces to one.
    """

    name: str
    columns: dict[str, str]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    time_column: str | None = None
    grain: timedelta = clock.DAY
    period_name: str = "period"
    file_format: str = "parquet"
    merge_rule: Callable[[DataFrame, Sequence[str]], DataFrame] | None = None

    @property
    def schema(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    def extended(self, **columns: str) -> "TableSpec":
        """Return a copy with extra columns, which are not visible to readers using the original spec."""
        return replace(self, columns=self.columns | columns)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the declared columns in schema order. A missing column raises an error."""
        return df.selectExpr(
            *[
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in self.columns.items()
            ]
        )

    def combine(self, df: DataFrame) -> DataFrame:
        """Apply the merge rule to produce one row per key."""
        return self.conform(self.merge_rule(df, self.key))

    def no_rows(self, spark: SparkSession) -> DataFrame:
        return self.conform(
            spark.range(0).selectExpr(*[f"NULL AS `{name}`" for name in self.columns])
        )

    def instant(self) -> Column:
        if self.time_column is None:
            raise ValueError(f"{self.name} has no time column")
        is_date = self.columns[self.time_column] == "date"
        return clock.day_start(self.time_column) if is_date else F.col(self.time_column)

    def period(self) -> Column:
        if self.time_column is None:
            return F.lit(0).cast("long")
        return (clock.hour_digits if self.grain == clock.HOUR else clock.day_digits)(
            self.instant()
        )

    def period_of(self, timestamp: datetime) -> int:
        return int(
            clock.as_utc(timestamp).strftime(
                "%Y%m%d%H" if self.grain == clock.HOUR else "%Y%m%d"
            )
        )

    def in_periods(self, partitions: Collection[int]) -> Column:
        """Build a filter for the given partitions, with time column bounds for predicate pushdown."""
        if self.time_column is None or not partitions:
            return F.lit(bool(partitions))
        grain_seconds = int(self.grain.total_seconds())
        starts = sorted(map(self._start_second, partitions))
        since, until = (
            F.timestamp_seconds(F.lit(second))
            for second in (starts[0], starts[-1] + grain_seconds)
        )
        in_range = (self.instant() >= since) & (self.instant() < until)
        if starts[-1] - starts[0] == grain_seconds * (len(starts) - 1):
            return in_range
        return in_range & F.floor(F.unix_seconds(self.instant()) / grain_seconds).isin(
            [start // grain_seconds for start in starts]
        )

    def _start_second(self, partition: int) -> int:
        day, hour = (
            divmod(partition, 100) if self.grain == clock.HOUR else (partition, 0)
        )
        # A faulty sender clock can produce a year outside the range that ``datetime`` supports.
        month = np.datetime64(day // 10000 - 1970, "Y") + np.timedelta64(
            day // 100 % 100 - 1, "M"
        )
        return int(
            (month + np.timedelta64(3600 * (24 * (day % 100 - 1) + hour), "s")).astype(
                int
            )
        )
