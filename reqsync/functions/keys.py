"""Normalize requisition keys for joins between each feed and the ledger."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from reqsync.functions.text import ColumnLike, as_column


def strict_number(key: ColumnLike) -> Column:
    """Parse a key of 1 to 18 ASCII digits as a long; null for anything else."""
    key = as_column(key)
    return F.when(key.rlike(r"\A[0-9]{1,18}\z"), key.try_cast("long"))


def lenient_number(key: ColumnLike) -> Column:
    """Like `strict_number`, but accepts the `.0` that spreadsheets append."""
    digits = F.substring_index(key, ".", 1)
    return F.when(
        as_column(key).rlike(r"\A[0-9]{1,18}(\.0)?\z"), digits.try_cast("long")
    )


def prefix_key(key: ColumnLike) -> Column:
    """Restore the `JR_` prefix that users omit when entering a long key in the CRM."""
    key = as_column(key)
    needs_prefix = (F.length(key) > 4) & ~key.contains("R")
    return F.when(needs_prefix, F.concat(F.lit("JR_"), key)).otherwise(key)


@dataclass(frozen=True)
class KeyRule:
    """Functions that normalize feed keys and ledger keys to a common join key."""

    of_feed: Callable[[ColumnLike], Column]
    of_ledger: Callable[[ColumnLike], Column]


KEY_RULES = {
    "a": KeyRule(strict_number, strict_number),
    "b": KeyRule(lenient_number, lenient_number),
    "c": KeyRule(as_column, prefix_key),
}


def key_rule_name(feed: ColumnLike) -> Column:
    """Return a feed's rule name in `KEY_RULES`. Unlisted feeds use feed C's string key rule."""
    feed = as_column(feed)
    return F.when(feed.isin(*KEY_RULES), feed).otherwise("c")


def normalize_feed_key(feed: ColumnLike, key: ColumnLike) -> Column:
    """Return the normalized join key as a string for a multi-feed table; null if invalid."""
    cases = [
        F.when(key_rule_name(feed) == name, rule.of_feed(key).cast("string"))
        for name, rule in KEY_RULES.items()
    ]
    return F.coalesce(*cases)
