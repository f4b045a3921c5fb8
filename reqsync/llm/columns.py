"""Column helpers that avoid name collisions with a DataFrame's other columns."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def spare_name(label: str) -> str:
    """Generate a unique temporary column name that will not collide with input columns."""
    return f"_{label}_{uuid.uuid4().hex}"


def text_or_empty(col_name: str) -> Column:
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def text_digest(col_name: str) -> Column:
    """Return the binary SHA-256 digest of a text column, for use as an exact-match key."""
    return F.unhex(F.sha2(text_or_empty(col_name), 256))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of `struct` as top-level columns."""
    temp_col = spare_name("record")
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` uses it in a loop."""
    return F.transform(F.array(value), func)[0]


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count elements less than `value` in an ascending array by binary search; 0 for a null array."""
    highest_bit = F.length(F.bin(F.coalesce(F.array_size(sorted_array), F.lit(0)))) - 1

    def advance(count: Column, bit: Column) -> Column:
        candidate = count + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(sorted_array, candidate - 1) < value, candidate).otherwise(
            count
        )

    return F.aggregate(F.sequence(highest_bit, F.lit(0)), F.lit(0), advance)
