"""Parse and normalize person names from client feeds."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from reqsync.functions.text import (
    ColumnLike,
    as_column,
    drop_trailing_space,
    empty_to_null,
    token_at,
)


def first_two_words(name: ColumnLike) -> Column:
    """Return the text before the second space, which drops a trailing initial."""
    return F.substring_index(name, " ", 2)


def before_comma(name: ColumnLike) -> Column:
    return F.substring_index(name, ",", 1)


def extract_surname(name: ColumnLike) -> Column:
    """Extract the surname from `Last, First M`; null if there is no comma."""
    return F.when(as_column(name).contains(","), before_comma(name))


def extract_given_name(name: ColumnLike) -> Column:
    """Extract the first given name from `Last, First M`; null if there is none."""
    return empty_to_null(F.regexp_extract(name, r"\A[^,]*+,[ ,]*+([^ ,]+)", 1))


def split_name(name: ColumnLike) -> Column:
    """Split `Last, First M` or `First Last` into a struct of `first_name` and `last_name`."""
    has_comma = as_column(name).contains(",")
    first_name = F.when(has_comma, extract_given_name(name)).otherwise(
        token_at(name, 1)
    )
    last_name = F.when(has_comma, before_comma(name)).otherwise(token_at(name, 2))
    return F.struct(
        empty_to_null(first_name).alias("first_name"),
        empty_to_null(last_name).alias("last_name"),
    )


def strip_name_id(name: ColumnLike) -> Column:
    """Strip the ID suffix from a name: `Ada Vale (10001)[C]` becomes `Ada Vale`."""
    return drop_trailing_space(F.regexp_extract(name, r"\A[^()0-9]*", 0))


def resolve_alias_by_substring(
    name: ColumnLike, aliases: Mapping[str, str], default: ColumnLike | None = None
) -> Column:
    """Return the alias for the first matching substring, else `default` if given, else `name`."""
    cases = [
        F.when(as_column(name).contains(text), alias) for text, alias in aliases.items()
    ]
    return F.coalesce(*cases, name if default is None else default)


def lower_and_trim(name: ColumnLike) -> Column:
    """Lowercase and trim a name; null if the result is empty."""
    return empty_to_null(F.lower(F.trim(name)))
