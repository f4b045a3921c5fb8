"""Rewrite "contains" and "ends with" joins as equi-joins.

Spark runs a join on `contains` as a nested loop over all pairs. Exploding each text into candidate
substrings instead makes the work linear in the number of texts. A substring is emitted only if its
length matches some pattern and its first character starts some pattern. Both sets stay small
regardless of the number of patterns, and they prevent a very long text from producing a quadratic
number of substrings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqsync.operators.tuning import repartition_across_cores


def _explode_pattern_lengths(
    df: DataFrame, text_col: str, patterns: DataFrame, pattern_col: str
) -> DataFrame:
    pattern_summary = F.struct(
        F.collect_set(F.length(pattern_col)).alias("lengths"),
        F.concat_ws("", F.collect_set(F.left(pattern_col, F.lit(1)))).alias("initials"),
    )
    return (
        repartition_across_cores(df)
        .withColumn("_needles", patterns.agg(pattern_summary).scalar())
        .withColumn("_initials", F.col("_needles.initials"))
        .withColumn("_length", F.explode_outer("_needles.lengths"))
        .filter(F.col("_length") <= F.length(text_col))
    )


def _matches_pattern_initial(substring: Column) -> Column:
    return F.col("_initials").contains(F.left(substring, F.lit(1)))


def explode_substrings(
    df: DataFrame, text_col: str, patterns: DataFrame, pattern_col: str
) -> DataFrame:
    """Explode `text_col` into distinct substrings that may match `patterns`, as `pattern_col`."""
    starts = F.sequence(F.lit(1), F.length(text_col) - F.col("_length") + 1)
    substring = F.substr(text_col, "_start", "_length")
    return (
        _explode_pattern_lengths(df, text_col, patterns, pattern_col)
        .withColumn("_start", F.explode(starts))
        .filter(
            _matches_pattern_initial(substring)
            & (F.position(substring, text_col) == F.col("_start"))
        )
        .select(*df.columns, substring.alias(pattern_col))
    )


def explode_suffixes(
    df: DataFrame, text_col: str, patterns: DataFrame, pattern_col: str
) -> DataFrame:
    """Explode `text_col` into suffixes that may match `patterns`, as `pattern_col`."""
    suffix = F.right(text_col, "_length")
    return (
        _explode_pattern_lengths(df, text_col, patterns, pattern_col)
        .filter(_matches_pattern_initial(suffix))
        .select(*df.columns, suffix.alias(pattern_col))
    )
