"""General-purpose string expressions."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

WORD_CHARACTERS = r"\p{L}\p{N}_"
WORD = f"[{WORD_CHARACTERS}]+"

# Maps client-specific state codes to their CRM equivalents.
STATE_SPELLINGS = {"USA_REM": "REMOTE"}


def as_column(value: ColumnLike) -> Column:
    return F.col(value) if isinstance(value, str) else value


def empty_to_null(text: ColumnLike) -> Column:
    return F.nullif(text, F.lit(""))


def drop_trailing_space(text: ColumnLike) -> Column:
    """Remove at most one trailing space."""
    return F.regexp_replace(text, r" \z", "")


def drop_commas(text: ColumnLike) -> Column:
    return F.replace(text, F.lit(","))


def join_fields(parts: Sequence[ColumnLike], separator: str) -> Column:
    """Concatenate `parts` with `separator`; null if any part is null."""
    first, *rest = map(as_column, parts)
    return F.concat(first, *(F.concat(F.lit(separator), part) for part in rest))


def token_at(text: ColumnLike, position: int) -> Column:
    """Split on single spaces and return the token at 1-based `position`; empty if out of range."""
    return F.split_part(text, F.lit(" "), F.lit(position))


def trailing_word(text: ColumnLike, empty: str = "") -> Column:
    """Return the text after the last space, or `empty` if the input is an empty string."""
    return F.when(as_column(text) == "", empty).otherwise(
        F.substring_index(text, " ", -1)
    )


def leading_code(text: ColumnLike) -> Column:
    """Extract the leading code from a value like `K04 - Care Staff`."""
    return F.substring_index(text, " - ", 1)


def contains_any(text: ColumnLike, substrings: Iterable[str]) -> Column:
    """Return whether `text` contains any of `substrings` (case-sensitive); false for null."""
    conditions = (as_column(text).contains(substring) for substring in substrings)
    return F.coalesce(reduce(or_, conditions, F.lit(False)), F.lit(False))


def has_two_runs(text: ColumnLike, char_class: str) -> Column:
    """Return whether `text` has two separate runs of a regex character class; false for null."""
    pattern = f"[{char_class}][^{char_class}]++[{char_class}]"
    return F.coalesce(as_column(text).rlike(pattern), F.lit(False))


def recode(
    value: ColumnLike, mapping: Mapping[str, str], default: ColumnLike | None = None
) -> Column:
    """Replace exact matches using `mapping`. Others become `default` if given, or pass through."""
    cases = [F.when(as_column(value) == old, new) for old, new in mapping.items()]
    return F.coalesce(*cases, value if default is None else default)


def parse_location(text: ColumnLike) -> Column:
    """Parse the first two words of a location into a struct of `regional_area` and `state_area`."""
    words = F.regexp_extract_all(text, F.lit(WORD), 0)
    return F.struct(
        F.get(words, 0).alias("regional_area"),
        recode(F.get(words, 1), STATE_SPELLINGS).alias("state_area"),
    )
