"""Window and join operators for skewed data.

A window or join shuffles all rows for a key to one task. These operators range-partition hot keys
into *slices*, process each slice independently, and exchange only boundary rows between slices.
The choice of split points affects load balancing, never the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattloom.functions.evaluation import with_rank
from wattloom.functions.numbers import column
from wattloom.session import get_shuffle_partitions

SLICE_COLUMN = "slice_no"

# Slices vary in size, so use several per shuffle partition to balance the load.
SLICES_PER_PARTITION = 16
# Split points are broadcast, so cap their number regardless of input size.
MAX_SPLIT_POINTS = 2**16 - 1
# Sample at most about one split point per this many rows, to avoid splitting small groups.
ROWS_PER_SPLIT_POINT = 2048
# Broadcast threshold. Lookup rows hold a few short strings, so this amounts to a few megabytes.
MOST_LOOKUP_ROWS = 50_000


def broadcast_if_small(lookup: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint if the lookup table is small. Triggers a count unless ``n_rows`` is given.

    A small table has low key cardinality, so a shuffle join with a large table would use only a
    few tasks. A larger lookup table has enough distinct keys for a regular join.
    """
    n_rows = lookup.count() if n_rows is None else n_rows
    return F.broadcast(lookup) if n_rows <= MOST_LOOKUP_ROWS else lookup


class RangeSlicer:
    """Range-partition each ``keys`` group by ``order_by`` into slices of similar size.

    As in a sample sort, split points are sampled uniformly from the whole input, so each group is
    split in proportion to its size, regardless of its value distribution. Sampling is hash-based,
    so it is deterministic across task retries. Rows that tie on ``order_by`` share a slice.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order_by: Column | str):
        self._group = F.xxhash64(*keys)
        self._order = column(order_by)
        self._n_cuts = min(
            SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession) - 1,
            MAX_SPLIT_POINTS,
        )
        hashed = df.select(
            F.xxhash64(self._group, self._order).alias("draw"),
            self._group.alias("cut_group"),
            self._order.alias("cut"),
        )
        sampled = hashed.filter(
            F.shiftrightunsigned("draw", 1) <= (2**63 - 1) // ROWS_PER_SPLIT_POINT
        )
        split_points = sampled.groupBy(F.pmod("draw", F.lit(self._n_cuts))).agg(
            F.min(F.struct("*")).alias("winner")
        )
        self._cuts = split_points.groupBy("winner.cut_group").agg(
            F.sort_array(F.collect_list("winner.cut")).alias("cuts")
        )

    def assign(self, df: DataFrame, only_split: bool = False) -> DataFrame:
        """Add a slice number that increases with ``order_by``. With ``only_split``, drop unsplit groups."""
        df = self._with_cuts(df, "inner" if only_split else "left").withColumn(
            "place", self._order
        )
        return with_rank(df, SLICE_COLUMN, "place", "cuts", self._n_cuts).drop(
            "place", "cuts"
        )

    def copy_to_each(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every slice of its group, for joining with a sliced DataFrame."""
        slice_numbers = F.sequence(F.lit(0), F.coalesce(F.array_size("cuts"), F.lit(0)))
        return (
            self._with_cuts(df, "left")
            .withColumn(SLICE_COLUMN, F.explode(slice_numbers))
            .drop("cuts")
        )

    def _with_cuts(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(
            F.broadcast(self._cuts), self._group == F.col("cut_group"), how
        ).drop("cut_group")


def keep_latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the last row by ``order_by`` (nulls sort first).

    Spark sorts by the keys to partially aggregate before the shuffle, which is fastest with the
    highest-cardinality key first.
    """
    value_columns = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("winner")
    )
    return latest.select(*keys, "winner.*").select(*df.columns)


def with_neighbours(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add the ``previous``, ``following`` and ``first`` row of each row's group as struct columns.

    ``order_by`` must be unique within a group. Each slice is padded with up to three rows from
    other slices, so that standard window functions are correct across slice boundaries.
    """
    fields = [
        *order_by,
        *(name for name in df.columns if name not in (*keys, *order_by)),
    ]
    row_struct = F.struct(*fields)
    slicer = RangeSlicer(
        df, keys, F.struct(*order_by) if len(order_by) > 1 else order_by[0]
    )

    bounds = slicer.assign(df, only_split=True).groupBy(*keys, SLICE_COLUMN)
    bounds = bounds.agg(
        F.min(row_struct).alias("head"), F.max(row_struct).alias("tail")
    )
    group_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    previous_row = F.lag("tail").over(group_window)
    first_row = F.when(previous_row.isNotNull(), F.first("head").over(group_window))
    overlap = bounds.withColumn(
        "needed", F.array(first_row, previous_row, F.lead("head").over(group_window))
    )
    padding = overlap.select(
        *keys,
        SLICE_COLUMN,
        F.inline(F.array_compact("needed")),
        F.lit(True).alias("borrowed"),
    )

    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order_by)
    padded = slicer.assign(df).withColumn("borrowed", F.lit(False)).unionByName(padding)
    neighbours = {
        name: F.struct(
            *[window_fn(field).over(slice_window).alias(field) for field in fields]
        )
        for name, window_fn in (
            ("previous", F.lag),
            ("following", F.lead),
            ("first", F.first),
        )
    }
    return (
        padded.withColumns(neighbours)
        .filter(~F.col("borrowed"))
        .drop("borrowed", SLICE_COLUMN)
    )


def with_running_max(
    df: DataFrame, keys: Sequence[str], order_by: str, value: Column, output_col: str
) -> DataFrame:
    """Add the running maximum of ``value`` within each group. Keys must not be null."""
    slicer = RangeSlicer(df, keys, order_by)
    slice_maxima = (
        slicer.assign(df, only_split=True)
        .groupBy(*keys, SLICE_COLUMN)
        .agg(F.max(value).alias("peak"))
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_maxima = slice_maxima.select(
        *keys, SLICE_COLUMN, F.max("peak").over(preceding_window).alias("carried")
    )
    slice_running_max = F.max(value).over(
        Window.partitionBy(*keys, SLICE_COLUMN).orderBy(order_by)
    )
    sliced = slicer.assign(df).join(preceding_maxima, [*keys, SLICE_COLUMN], "left")
    return sliced.withColumn(output_col, F.greatest(slice_running_max, "carried")).drop(
        SLICE_COLUMN, "carried"
    )


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], spread_by: str, how: str
) -> DataFrame:
    """Perform an inner, left or anti join, salting hot left-side keys by ranges of ``spread_by``."""
    slicer = RangeSlicer(left, keys, spread_by)
    return (
        slicer.assign(left)
        .join(slicer.copy_to_each(right), [*keys, SLICE_COLUMN], how)
        .drop(SLICE_COLUMN)
    )


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    at: str,
    valid_from: str,
    spread_by: str,
) -> DataFrame:
    """Join each event to its key's latest state at or before the event time. Unmatched events get nulls.

    Events and states are unioned into one timeline, so each event matches at most one state.
    A key may have any number of events but should have few states. Key matching is null-safe.
    """
    slicer = RangeSlicer(events, keys, spread_by)
    state_struct = F.struct(
        *[name for name in states.columns if name not in keys]
    ).alias("state")
    state_changes = slicer.copy_to_each(
        states.select(*keys, F.col(valid_from).alias(at), state_struct)
    )
    timeline = slicer.assign(events).unionByName(
        state_changes, allowMissingColumns=True
    )
    is_event = F.isnull("state")
    window = (
        Window.partitionBy(*keys, SLICE_COLUMN)
        .orderBy(at, is_event)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    forward_filled = timeline.withColumn(
        "current", F.last("state", ignorenulls=True).over(window)
    )
    return forward_filled.filter(is_event).select(*events.columns, "current.*")
