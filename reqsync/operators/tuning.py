"""Optimizer workarounds for cases where Spark's size or cost estimates are misleading."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Approximate minimum size of the input splits that Spark creates.
MIN_TASK_BYTES = 4 * 2**20


def repartition_across_cores(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition across all cores before a step that is expensive relative to its input size.

    Adaptive query execution would otherwise coalesce the small input into a single partition.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Apply `repartition_across_cores` if `df` is too small to yield an input split per core."""
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        repartition_across_cores(df)
        if estimated_bytes < num_cores * MIN_TASK_BYTES
        else df
    )


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for an exploded DataFrame, whose size Spark underestimates."""
    return df.hint("merge")


def prevent_inlining(expr: Column) -> Column:
    """Wrap `expr` so that the optimizer does not inline it in downstream filters and join keys."""
    return F.explode(F.array(expr))
