"""Mix sources to target weights by weighted fair queueing. No Python runs on executors.

Each source queues its documents in shuffled order for one or more passes. A document's virtual finish
time is the cumulative word count at its end, divided by the source's target. Serving all queues in order
of that time (Demers, Keshav and Shenker, 1989) keeps every segment of the mix near the target proportions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattloom.llm.corpus import (
    WORD,
    join_group_lookup,
    checkpoint_to_scratch,
    select_texts,
)


def document_sizes(docs: DataFrame, source: str = "source") -> DataFrame:
    """Return ``doc_id``, ``source`` and ``size`` in words (0 for a null text).

    See :mod:`wattloom.llm` for the handling of irregular rows.
    """
    size = F.regexp_count("text", F.lit(WORD)).cast("long").alias("size")
    return checkpoint_to_scratch(
        select_texts(docs, source=F.col(source).cast("string")).select(
            "doc_id", "source", size
        ),
        "sizes",
    )


def cyclic_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, sorted by code point with nulls last."""
    ranked = _with_prefix_sums(
        sizes.select("source").distinct(),
        [],
        [F.asc_nulls_last("source")],
        rank=F.lit(1),
    )
    weight = F.get(
        F.lit([float(weight) for weight in cycle]),
        (F.col("rank") % len(cycle)).cast("int"),
    )
    return ranked.select("source", weight.alias("weight"))


def source_targets(
    sizes: DataFrame, weights: DataFrame, budget: float, max_passes: int = 2
) -> DataFrame:
    """Allocate ``budget`` words to the sources in proportion to ``weights`` (``source``, ``weight``).

    Each ``target`` is capped at ``max_passes`` times its ``source_size``; the excess is redistributed until
    no cap is exceeded. Null is treated as a regular source. Sources without a positive weight get a
    target of 0, and multiple weights for the same source are summed.
    """
    source_weights = weights.select("source", F.col("weight").cast("double"))
    by_source = (
        sizes.select("source", "size")
        .unionByName(source_weights, allowMissingColumns=True)
        .groupBy("source")
    )
    sources = by_source.agg(
        F.sum("size").alias("source_size"),
        F.greatest(F.sum("weight"), F.lit(0.0)).alias("weight"),
    )
    sources = checkpoint_to_scratch(sources.dropna(subset="source_size"), "sources")

    weight = F.col("weight")
    cap = (F.col("source_size") * max_passes).cast("double")
    scale, prev_n_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (cap <= weight * scale)
        n_capped, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.select(
                "source", "source_size", F.least(cap, weight * scale).alias("target")
            )
        scale = max(scale, (budget - (capped_words or 0)) / uncapped_weight)
        prev_n_capped = n_capped


def with_targets(df: DataFrame, targets: DataFrame) -> DataFrame:
    """Add the ``source_size`` and ``target`` of each document's source. A struct key makes the join null-safe."""
    join_key = {"source_key": F.struct("source")}
    return join_group_lookup(
        df.withColumns(join_key),
        targets.withColumns(join_key).drop("source"),
        "source_key",
    ).drop("source_key")


def build_fair_mix(
    sizes: DataFrame, targets: DataFrame, budget: float, seed: int = 0
) -> DataFrame:
    """Build the mix in serving order, with one row for each time a document is selected.

    Returns a zero-based ``position``, ``doc_id``, ``source``, ``pass_no``, ``size``, ``finish_time`` and
    ``words_before``. The mix ends at the document boundary nearest to ``budget``, and each source's word
    count differs from its target by less than its longest document. Documents without words are
    excluded. Ties in finish time are broken by ``doc_id``; the order depends only on the ids and the ``seed``.
    """
    eligible = with_targets(sizes.filter("size > 0"), targets).filter("target > 0")
    n_passes = F.ceil(F.col("target") / F.col("source_size")).cast("int")
    queued = eligible.withColumn(
        "pass_no", F.explode(F.sequence(F.lit(0), n_passes - 1))
    ).drop("source_size")
    queue_order = [
        F.col("pass_no"),
        F.xxhash64("doc_id", "pass_no", F.lit(seed)),
        F.col("doc_id"),
    ]
    queued = _with_prefix_sums(
        queued, ["source"], queue_order, queued=F.col("size")
    ).filter("queued < target")

    with_finish_time = queued.withColumn(
        "finish_time", (F.col("queued") + F.col("size")) / F.col("target")
    )
    serving_order = [F.col("finish_time"), F.col("doc_id"), F.col("pass_no")]
    scheduled = _with_prefix_sums(
        with_finish_time,
        [],
        serving_order,
        position=F.lit(1),
        words_before=F.col("size"),
    )
    within_budget = scheduled.filter(
        F.col("words_before") + F.col("size") / 2 <= budget
    )
    return within_budget.select(
        "position", "doc_id", "source", "pass_no", "size", "finish_time", "words_before"
    )


def _with_prefix_sums(
    df: DataFrame, keys: list[str], order_by: list[Column], **values: Column
) -> DataFrame:
    """Add an exclusive prefix sum of each value per key, without sending all rows of a key to one task.

    Rows are range-partitioned and checkpointed, which keeps the partitions stable across retries. Each
    partition is summed independently, and only one total per partition and key is exchanged between them.
    """
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "range_no", F.spark_partition_id()
    )
    partitioned = checkpoint_to_scratch(partitioned, "sorted-ranges").withColumn(
        "stretch", F.struct("range_no", *keys)
    )
    preceding_rows = Window.unboundedPreceding, -1
    offset_window = (
        Window.partitionBy(*[f"stretch.{key}" for key in keys])
        .orderBy("stretch.range_no")
        .rowsBetween(*preceding_rows)
    )
    local_window = (
        Window.partitionBy("stretch").orderBy(*order_by).rowsBetween(*preceding_rows)
    )

    totals = partitioned.groupBy("stretch").agg(
        *[F.sum(value).alias(name) for name, value in values.items()]
    )
    offsets = totals.select(
        "stretch",
        *[
            F.coalesce(F.sum(name).over(offset_window), F.lit(0)).alias(name)
            for name in values
        ],
    )
    sums = {
        name: F.col(name) + F.coalesce(F.sum(value).over(local_window), F.lit(0))
        for name, value in values.items()
    }
    return (
        partitioned.join(offsets, "stretch")
        .withColumns(sums)
        .drop("stretch", "range_no")
    )
