"""Helpers that add a column in several steps where Spark would evaluate a single expression slowly."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_evaluated_once(
    df: DataFrame, output_col: str, expr: Column
) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate it once per row however often it is used downstream.

    The optimizer inlines a regular column's expression, with all its dependencies, into every
    filter and Python UDF call that references it. It never inlines the output of a generator.
    """
    return df.withColumn(output_col, F.explode(F.array(expr)))


def with_rank(
    df: DataFrame,
    output_col: str,
    value: str,
    sorted_array: str,
    longest: int,
    ties: bool = True,
) -> DataFrame:
    """Add the count of elements in ``sorted_array`` below ``value``, including equal ones if ``ties`` is set.

    This is a binary search over ascending arrays of up to ``longest`` elements. The loop is unrolled
    so it stays in whole-stage codegen, which a higher-order function over the array would not.
    """
    df = df.withColumn(output_col, F.lit(0))
    for bit in reversed(range(longest.bit_length())):
        should_advance = f"get({sorted_array}, {output_col} + {2**bit - 1}) {'<=' if ties else '<'} {value}"
        df = df.withColumn(
            output_col, F.expr(f"{output_col} + if({should_advance}, {2**bit}, 0)")
        )
    return df
