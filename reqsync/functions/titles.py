"""Clean job titles and build job names from them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reqsync.functions.text import (
    ColumnLike,
    as_column,
    drop_commas,
    drop_trailing_space,
    join_fields,
)

LONG_TITLE = 70


def job_label(title: ColumnLike, key: ColumnLike) -> Column:
    """Build the CRM job name, `title - key`."""
    return join_fields([title, as_column(key).cast("string")], " - ")


def shorten_title(title: ColumnLike, limit: int = LONG_TITLE) -> Column:
    """Remove commas from a title longer than `limit`. The title is never truncated."""
    return F.when(F.length(title) > limit, drop_commas(title)).otherwise(
        as_column(title)
    )


def base_title(title: ColumnLike) -> Column:
    """`Lab Clerk - Nights` gives `Lab Clerk`. A hyphen inside a word cuts as well."""
    return drop_trailing_space(F.substring_index(title, "-", 1))


def coded_title(title: ColumnLike) -> Column:
    """Strip the key and status from a title: `JR_1 Lab Clerk (Open)` becomes `Lab Clerk`.

    Only the first two hyphen-separated segments are kept.
    """
    leading_segments = F.translate(F.substring_index(title, "-", 2), "-", " ")
    return drop_trailing_space(
        F.regexp_extract(leading_segments, r"\A[^ ]*+ ?([^(]*)", 1)
    )
