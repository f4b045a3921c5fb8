"""Compare two versions of a table with non-unique keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compare_versions(
    df: DataFrame, is_new: Column, key_cols: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Compare the old and new sets of values for each key and field.

    Returns the keys and fields whose sets differ. `in_old` and `in_new` flag which versions contain
    the key; `old_value` and `new_value` are the minimum non-null value unique to that version. The
    comparison is null-safe. The sets are never collected, so a key may have any number of rows.
    """
    values_df = df.select(
        *key_cols, is_new.alias("is_new"), *(F.col(f).cast("string") for f in fields)
    )
    in_old, in_new = F.col("in_old"), F.col("in_new")
    return (
        values_df.unpivot([*key_cols, "is_new"], list(fields), "field_name", "value")
        .groupBy(*key_cols, "field_name", "value")
        .agg(
            F.bool_or(~F.col("is_new")).alias("in_old"),
            F.bool_or("is_new").alias("in_new"),
        )
        .groupBy(*key_cols, "field_name")
        .agg(
            F.bool_or(in_old).alias("in_old"),
            F.bool_or(in_new).alias("in_new"),
            F.bool_or(in_old != in_new).alias("differs"),
            F.min(F.when(~in_new, F.col("value"))).alias("old_value"),
            F.min(F.when(~in_old, F.col("value"))).alias("new_value"),
        )
        .filter("differs")
        .drop("differs")
    )
