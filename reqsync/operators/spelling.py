"""Find all pairs of names within a Levenshtein distance of two, without a cross join.

Each name is split into `SEGMENTS` segments. Two edits affect at most two of them, so the others
are unchanged apart from an offset caused by insertions or deletions. Those remaining segments form
the blocking key, with one key per pair of deleted segments and possible offset. A key covers three
quarters of a name, so a shared given name or surname alone does not produce a candidate pair, and
the number of keys does not grow with name length.

Either side of the join can compensate for an edit's offset, which triples that side's keys. If
each side compensates for one edit, they match on the intermediate name. A name therefore has 28,
84 or 252 keys, and the edits are split between the sides to minimize the total.
"""

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqsync.operators.tuning import prevent_broadcast, repartition_across_cores

MAX_EDITS = 2
SEGMENTS = 8

# Change in segment length caused by a deletion, substitution or insertion.
_LENGTH_DELTAS = (-1, 0, 1)


def _inline_literal_rows(rows, *column_names: str) -> Column:
    structs = ", ".join(f"struct{tuple(row)}" for row in rows)
    return F.inline(F.expr(f"array({structs})")).alias(*column_names)


def _generate_deletion_keys(
    df: DataFrame, name_column: str, edit_indices: range
) -> DataFrame:
    """Generate blocking keys by hashing each name with every pair of segments deleted in turn.

    `edit_indices` selects which of the two deleted segments may have changed length.
    """
    first_segment, second_segment, first_delta, second_delta = map(
        F.col, ("i", "j", "grown_i", "grown_j")
    )
    length_deltas = (
        _LENGTH_DELTAS if edit in edit_indices else (0,) for edit in range(MAX_EDITS)
    )
    common_length = F.length(name_column) - first_delta - second_delta

    def segment_start(segment: Column) -> Column:
        return F.floor(segment * common_length / SEGMENTS).cast("int")

    def slice_name(start: Column, end: Column, offset: Column) -> Column:
        return F.substr(name_column, start + offset + 1, end - start)

    blocking_key = F.xxhash64(
        common_length,
        first_segment,
        second_segment,
        slice_name(F.lit(0), segment_start(first_segment), F.lit(0)),
        slice_name(
            segment_start(first_segment + 1), segment_start(second_segment), first_delta
        ),
        slice_name(
            segment_start(second_segment + 1), common_length, first_delta + second_delta
        ),
    )
    return (
        repartition_across_cores(df.select(name_column))
        .select(
            name_column,
            _inline_literal_rows(combinations(range(SEGMENTS), MAX_EDITS), "i", "j"),
        )
        .select(
            "*", _inline_literal_rows(product(*length_deltas), "grown_i", "grown_j")
        )
        .select(name_column, blocking_key.alias("remainder"))
    )


def _choose_typed_side_edits(typed_count: int, reference_count: int) -> int:
    def count_keys(typed_edits: int) -> int:
        num_deltas = len(_LENGTH_DELTAS)
        return typed_count * num_deltas**typed_edits + reference_count * num_deltas ** (
            MAX_EDITS - typed_edits
        )

    return min(range(MAX_EDITS + 1), key=count_keys)


def fuzzy_match_names(
    typed_df: DataFrame,
    typed_column: str,
    reference_df: DataFrame,
    reference_column: str,
) -> DataFrame:
    """Return all pairs of hand-typed and reference names within `MAX_EDITS`, with `edit_distance`.

    Both inputs should be deduplicated. They are counted first, so materialize any input that is
    expensive to recompute.
    """
    typed_edits = _choose_typed_side_edits(typed_df.count(), reference_df.count())
    candidates = _generate_deletion_keys(
        typed_df, typed_column, range(typed_edits)
    ).join(
        prevent_broadcast(
            _generate_deletion_keys(
                reference_df, reference_column, range(typed_edits, MAX_EDITS)
            )
        ),
        "remainder",
    )
    distance = F.levenshtein(typed_column, reference_column, MAX_EDITS)
    return (
        candidates.select(typed_column, reference_column)
        .distinct()
        .withColumn("edit_distance", distance)
        .filter(F.col("edit_distance") >= 0)
    )
