"""Approximate and exact grouped quantiles that scale to arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattloom.operators.skew import broadcast_if_small
from wattloom.sources.folders import materialize

# The relative rank error of an approximate quantile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 5000


def sketch_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: dict[str, float],
    count_as: str,
) -> DataFrame:
    """Compute each group's exact count and approximate quantiles, using a single mergeable sketch."""
    estimates = F.percentile_approx(
        value_col, list(quantiles.values()), SKETCH_ACCURACY
    ).alias("estimates")
    aggregated = df.groupBy(*keys).agg(F.count(value_col).alias(count_as), estimates)
    quantile_cols = [
        F.get("estimates", index).alias(name) for index, name in enumerate(quantiles)
    ]
    return aggregated.select(*keys, count_as, *quantile_cols)


def summarize_with_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: dict[str, float],
    agg_exprs: Sequence[Column],
) -> DataFrame:
    """Compute ``agg_exprs`` and the exact, linearly interpolated ``quantiles`` for each group.

    Null values are passed to ``agg_exprs`` but excluded from quantiles. Null keys form their own group.

    Spark's ``percentile`` holds a group's distinct values in the memory of one task. To avoid that, a first
    pass computes the aggregates and a sketch that gives lower and upper bounds for each quantile. A second
    pass only counts the values outside those bounds, so about one value in a thousand is shuffled and sorted.
    """
    margin = 2 / SKETCH_ACCURACY
    bound_levels = [
        min(max(level + sign * margin, 0.0), 1.0)
        for level in quantiles.values()
        for sign in (-1, 1)
    ]
    # Structs compare null fields as equal, so a struct join key makes the joins below null-safe.
    keyed = df.withColumn("group", F.struct(*keys))
    aggregated = keyed.groupBy("group").agg(
        F.percentile_approx(value_col, bound_levels, SKETCH_ACCURACY).alias("edges"),
        *agg_exprs
    )
    summary = materialize(aggregated, "summary")

    values = keyed.select("group", F.col(value_col).alias("value")).dropna(
        subset="value"
    )
    values_with_bounds = values.join(
        broadcast_if_small(summary.select("group", "edges")), "group"
    )
    result = summary.drop("edges").join(
        _exact_quantiles(values_with_bounds, quantiles), "group", "left"
    )
    return result.select("group.*", *result.columns[1:])


def _exact_quantiles(
    values_with_bounds: DataFrame, quantiles: dict[str, float]
) -> DataFrame:
    """Compute exact quantiles from values annotated with approximate quantile bounds.

    Out-of-bounds values collapse into one bucket per side. Each bucket keeps the value closest to
    its bound, which may be needed for interpolation.
    """
    value = F.col("value")
    quantile_idx = F.col("level_no")
    side = F.col("side")
    lower_bound, upper_bound = (
        F.get("edges", 2 * quantile_idx + offset) for offset in (0, 1)
    )
    exploded = values_with_bounds.withColumn(
        "level_no", F.explode(F.lit(list(range(len(quantiles)))))
    )
    exploded = exploded.withColumn(
        "side",
        F.when(value < lower_bound, -1).when(value > upper_bound, 1).otherwise(0),
    )
    buckets = exploded.groupBy(
        "group", "level_no", "side", F.when(side == 0, value).alias("inside")
    ).agg(
        F.count("*").alias("size"),
        F.when(side < 0, F.max(value)).otherwise(F.min(value)).alias("value"),
    )
    quantile_window = Window.partitionBy("group", "level_no")
    ranked = buckets.repartition("group").withColumns(
        {
            "n_up_to": F.sum("size").over(quantile_window.orderBy("value")),
            "n_values": F.sum("size").over(quantile_window),
        }
    )

    def interpolate_quantile(index: int, level: float) -> Column:
        position = (F.col("n_values") - 1) * level
        lower, upper = (
            F.min(
                F.when(
                    (quantile_idx == index) & (F.col("n_up_to") > round_fn(position)),
                    value,
                )
            )
            for round_fn in (F.floor, F.ceil)
        )
        return lower + (upper - lower) * F.max(position - F.floor(position))

    return ranked.groupBy("group").agg(
        *[
            interpolate_quantile(index, quantiles[name]).alias(name)
            for index, name in enumerate(quantiles)
        ]
    )
