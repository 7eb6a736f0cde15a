"""Idempotent table write operations that touch only the affected partitions.

Rows with the same key must belong to the same partition, which holds whenever the key includes or
determines the table's time column.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.functions.clock import as_utc
from wattloom.sources.spec import TableSpec
from wattloom.sources.table import PartitionFolders, Table, only

# A partition with more appends than this is eligible for compaction.
MOST_APPENDS = 8
# Maximum number of similarly sized folders an active partition can accumulate before compaction.
COMPACTION_THRESHOLD = 16
# Approximate maximum time span of a micro-batch. Used only as a hint for splitting output files.
BATCH_SPAN = timedelta(days=7)


class ContractError(ValueError):
    """Raised when incoming rows violate the table contract, e.g. duplicate keys or nulls in required columns."""


@dataclass(frozen=True)
class BatchStats:
    """Batch statistics. ``earliest`` holds the minimum of each required timestamp column, in epoch microseconds."""

    n_rows: int
    periods: set[int]
    earliest: dict[str, int]


def validate_batch(df: DataFrame, spec: TableSpec) -> BatchStats:
    """Enforce the table's unique key and not-null constraints, computing batch statistics in the same pass."""
    timestamp_cols = [
        name for name in spec.required if spec.columns[name] == "timestamp"
    ]
    is_incomplete = reduce(or_, map(F.isnull, spec.required), F.lit(False))
    key_stats_df = df.groupBy(spec.period().alias("period"), *spec.key).agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_incomplete).alias("n_incomplete"),
        *[F.min(F.unix_micros(name)).alias(f"first_{name}") for name in timestamp_cols],
    )
    partition_stats_df = key_stats_df.groupBy("period").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_incomplete").alias("n_incomplete"),
        F.count_if(F.col("n_rows") > 1).alias("n_repeated"),
        *[F.min(f"first_{name}").alias(name) for name in timestamp_cols],
    )
    partition_stats = partition_stats_df.collect()
    if n_incomplete := sum(row.n_incomplete for row in partition_stats):
        raise ContractError(
            f"{spec.name}: {n_incomplete} rows lack one of {', '.join(spec.required)}"
        )
    if spec.key and (
        n_duplicate_keys := sum(row.n_repeated for row in partition_stats)
    ):
        raise ContractError(
            f"{spec.name}: {n_duplicate_keys} values of the key {', '.join(spec.key)} repeat"
        )
    return BatchStats(
        n_rows=sum(row.n_rows for row in partition_stats),
        periods={row.period for row in partition_stats},
        earliest={
            name: min(row[name] for row in partition_stats)
            for name in timestamp_cols
            if partition_stats
        },
    )


def upsert(table: Table, df: DataFrame, on: Sequence[str] | None = None) -> int:
    """Upsert rows, replacing existing rows that match on the ``on`` columns (default: the table key).

    The input is validated before anything is written. It is evaluated several times, so materialize
    expensive inputs first. Only partitions with matching rows are rewritten; the others are appended to.
    Returns the number of rows upserted.
    """
    on = list(on or table.spec.key)
    version = table.ensure()
    df = table.spec.conform(df)
    stats = validate_batch(df, table.spec)
    if not stats.n_rows:
        return 0

    matched_partitions = set()
    if overlapping_folders := only(version.folders, stats.periods):
        # Older rows can't match, and these lower bounds enable data skipping.
        existing_df = table.scan(overlapping_folders)
        for name in stats.earliest.keys() & on:
            existing_df = existing_df.filter(
                F.col(name) >= F.timestamp_micros(F.lit(stats.earliest[name]))
            )
        matched_partitions = table.periods_of(existing_df.join(df, on, "left_semi"))
    retained_df = table.scan(only(overlapping_folders, matched_partitions)).join(
        df, on, "left_anti"
    )
    staged = table.stage_spread(retained_df, len(matched_partitions)), table.stage(
        df, len(stats.periods)
    )
    table.publish(version, *staged, replacing=matched_partitions)
    return stats.n_rows


def merge_batch(table: Table, df: DataFrame) -> set[int]:
    """Write a batch to a merge-on-read table and return the batch's partitions. Cost scales with batch size.

    The batch is reduced by key and appended; readers merge it with existing rows. A partition is compacted
    when it becomes idle or has too many folders, skipping any folder larger than all smaller ones combined.
    This prevents a few late rows from triggering a rewrite of a full hour of fleet data.
    """
    version = table.ensure()
    staged = table.stage_spread(table.spec.combine(df), BATCH_SPAN // table.spec.grain)
    idle_partitions = set(version.gained) - staged.keys()
    to_compact: PartitionFolders = {}
    for partition, folders in only(
        version.folders, idle_partitions | staged.keys()
    ).items():
        max_folders = 1 if partition in idle_partitions else COMPACTION_THRESHOLD
        if (
            len(folders) > max_folders
            and len(candidates := _select_folders_to_compact(table, partition, folders))
            > max_folders
        ):
            to_compact[partition] = candidates
    retained = {
        partition: [name for name in version.folders[partition] if name not in folders]
        for partition, folders in to_compact.items()
    }
    table.publish(
        version,
        retained,
        table.stage_spread(table.scan(to_compact), len(to_compact)),
        staged,
        replacing=to_compact,
    )
    return set(staged)


def _select_folders_to_compact(
    table: Table, partition: int, folders: list[str]
) -> list[str]:
    """Select folders to compact such that none is larger than the rest combined."""
    sizes = {name: table.n_bytes(name, partition) for name in folders}
    candidates = sorted(folders, key=sizes.get)
    while candidates and sizes[candidates[-1]] > sum(map(sizes.get, candidates[:-1])):
        candidates.pop()
    return candidates


def append_new(table: Table, df: DataFrame) -> set[int]:
    """Append rows whose key is not yet in the table, using null-safe equality. Expects one row per key.

    A partition is rewritten only for compaction, once it stops receiving rows. Returns the partitions
    of all input rows, new or not, so that a replay also refreshes downstream data.
    """

    def join_on_key(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        join_condition = [
            F.col(f"own.{name}").eqNullSafe(F.col(f"other.{name}"))
            for name in table.spec.key
        ]
        return left.alias("own").join(right.alias("other"), join_condition, how)

    version = table.ensure()
    staged = table.stage_spread(df, BATCH_SPAN // table.spec.grain)
    overlapping = staged.keys() & version.folders.keys()
    incoming_df = table.scan(only(staged, overlapping))
    existing_df = table.scan(only(version.folders, overlapping))
    # Semi and anti joins can broadcast only their right side. Joining in two steps deduplicates a small
    # batch against the existing data without shuffling that data.
    new_df = join_on_key(
        incoming_df, join_on_key(existing_df, incoming_df, "left_semi"), "left_anti"
    )
    table.publish(
        version,
        table.stage_spread(new_df, len(overlapping)),
        only(staged, staged.keys() - overlapping),
    )
    if staged:
        compact(table, MOST_APPENDS, sparing=staged)
    return set(staged)


def overwrite_partitions(
    table: Table, partitions: Collection[int], df: DataFrame
) -> None:
    """Overwrite the given partitions with ``df``, emptying any that have no incoming rows."""
    version = table.ensure()
    staged = table.stage(df, len(partitions))
    if unexpected := staged.keys() - partitions:
        raise ContractError(
            f"{table.spec.name}: rows of {sorted(unexpected)} lie outside the replaced periods"
        )
    table.publish(version, staged, replacing=partitions)


def overwrite_since(table: Table, cutoff: datetime, df: DataFrame) -> None:
    """Delete all existing rows at or after ``cutoff`` and insert ``df``."""
    version = table.ensure()
    partitions = table.periods_between(version, cutoff, None)
    boundary_partitions = partitions & table.periods_between(version, None, cutoff)
    retained_df = table.scan(only(version.folders, boundary_partitions)).filter(
        table.spec.instant() < as_utc(cutoff)
    )
    table.publish(
        version,
        table.stage_spread(retained_df, len(boundary_partitions)),
        table.stage(df),
        replacing=partitions,
    )


def compact(table: Table, max_folders: int = 1, sparing: Collection[int] = ()) -> int:
    """Compact partitions with more than ``max_folders`` folders, except those in ``sparing``, and return the count."""
    version = table.ensure()
    fragmented = {
        partition
        for partition, folders in version.folders.items()
        if len(folders) > max_folders
    } - set(sparing)
    if fragmented:
        table.publish(
            version,
            table.stage(table.scan(only(version.folders, fragmented))),
            replacing=fragmented,
        )
    return len(fragmented)
