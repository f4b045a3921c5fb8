"""Entity resolution of person names against user and employee directories.

Each `match_*` function takes distinct names and returns one row per name. The `resolve_*`
functions apply the matches to whole tables and preserve their row count. Directories are
aggregated before the join, so common names cause no fan-out. Matching is case-insensitive, and
names are treated as literal strings, never patterns.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqsync.functions.classify import first_matching_label
from reqsync.functions.names import before_comma, extract_given_name, extract_surname
from reqsync.functions.text import (
    ColumnLike,
    contains_any,
    empty_to_null,
    trailing_word,
)
from reqsync.operators.containment import explode_substrings, explode_suffixes
from reqsync.operators.joins import distinct_keys, keep_keys, lookup_join
from reqsync.operators.shape import fill_defaults, map_columns
from reqsync.operators.tuning import prevent_broadcast
from reqsync.workspace import materialize

NameTokenizer = Callable[[ColumnLike], Column]

# Surname extractor for each feed's batches, used for the fallback user match.
SURNAME_TOKENIZERS: dict[str, NameTokenizer] = {
    "a": trailing_word,
    "b": before_comma,
    "c": trailing_word,
}

ON_ROSTER_STATUSES = ("matched", "override")


def match_roster(
    names: DataFrame, users: DataFrame, name_column: str, overrides: Iterable[str] = ()
) -> DataFrame:
    """Match `Last, First` names to active users by surname, or by full name if that is ambiguous.

    Adds `surname`, `given_name`, `surname_matches`, `full_matches`, the match status `verdict`,
    and `owner`, a struct of the user's `full_name` and `coach` if exactly one user matches.
    """
    by_full_name = (
        users.filter("is_active")
        .groupBy(
            F.lower("last_name").alias("last_key"),
            F.lower("first_name").alias("first_key"),
        )
        .agg(
            F.count("*").alias("full_matches"),
            F.min(F.struct("full_name", "coach")).alias("full_match"),
        )
    )
    by_surname = by_full_name.groupBy("last_key").agg(
        F.sum("full_matches").alias("surname_matches"),
        F.min("full_match").alias("surname_match"),
    )
    parsed_names = names.withColumns(
        {
            "surname": extract_surname(name_column),
            "given_name": extract_given_name(name_column),
        }
    ).withColumns({"last_key": F.lower("surname"), "first_key": F.lower("given_name")})
    matched_df = lookup_join(
        lookup_join(parsed_names, by_surname, "last_key"),
        by_full_name,
        ["last_key", "first_key"],
    )
    is_unique_surname = F.col("surname_matches") == 1
    conditions = {
        "no_comma": F.col("surname").isNull(),
        "matched": is_unique_surname | (F.col("full_matches") > 0),
        "override": contains_any(name_column, overrides),
    }
    return map_columns(
        fill_defaults(matched_df, {"surname_matches": 0, "full_matches": 0}),
        *names.columns,
        "surname",
        "given_name",
        "surname_matches",
        "full_matches",
        verdict=first_matching_label(conditions, "unmatched"),
        owner=F.when(is_unique_surname, F.col("surname_match")).when(
            F.col("full_matches") == 1, F.col("full_match")
        ),
    )


def filter_roster(
    rows: DataFrame, users: DataFrame, name_column: str, overrides: Iterable[str] = ()
) -> DataFrame:
    """Keep the rows whose recruiter is on the firm's roster, adding `owner` for unique matches."""
    roster = match_roster(
        distinct_keys(rows, name_column), users, name_column, overrides
    )
    members = roster.filter(F.col("verdict").isin(*ON_ROSTER_STATUSES)).select(
        name_column, "owner"
    )
    return lookup_join(rows, members, name_column, "inner")


def resolve_owner(rows: DataFrame, users: DataFrame, name_column: str) -> DataFrame:
    """Add `resolution`, `job_owner` and `coach`. Unresolved names pass through unchanged."""
    roster = match_roster(distinct_keys(rows, name_column), users, name_column)
    conditions = {
        "resolved": F.col("owner").isNotNull(),
        "ambiguous": F.col("surname_matches") > 1,
    }
    return map_columns(
        lookup_join(
            rows, roster.select(name_column, "surname_matches", "owner"), name_column
        ),
        *rows.columns,
        resolution=first_matching_label(conditions, "unmatched"),
        job_owner=F.coalesce("owner.full_name", name_column),
        coach="owner.coach",
    )


def index_users_by_suffix(users: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return one row per user and lowercase name suffix (`token`) that could match `tokens`."""
    user_names = users.select(
        "user_id", "full_name", F.lower("full_name").alias("name_key")
    )
    return explode_suffixes(user_names, "name_key", tokens, "token").drop("name_key")


def match_users(
    names: DataFrame, users: DataFrame, name_column: str, token: Column
) -> DataFrame:
    """Match names to users by full name, falling back to a suffix match on `token`.

    Includes inactive users. Adds `matched_by`, the lowest matching `user_id` and `match_count`.
    """
    match_summary = F.struct(
        F.min("user_id").alias("user_id"), F.count("*").alias("match_count")
    )
    keyed_df = names.withColumns(
        {"name_key": F.lower(name_column), "token": empty_to_null(F.lower(token))}
    )
    by_full_name = users.groupBy(F.lower("full_name").alias("name_key")).agg(
        match_summary.alias("exact")
    )
    by_suffix = (
        index_users_by_suffix(users, keyed_df)
        .groupBy("token")
        .agg(match_summary.alias("suffix"))
    )
    conditions = {
        match_type: F.col(match_type).isNotNull() for match_type in ("exact", "suffix")
    }
    return map_columns(
        lookup_join(
            lookup_join(keyed_df, by_full_name, "name_key"),
            prevent_broadcast(by_suffix),
            "token",
        ),
        *names.columns,
        matched_by=first_matching_label(conditions, "none"),
        user_id=F.coalesce("exact.user_id", "suffix.user_id"),
        match_count=F.coalesce("exact.match_count", "suffix.match_count", F.lit(0)),
    )


def resolve_user(
    rows: DataFrame, users: DataFrame, token: NameTokenizer, **names: str
) -> DataFrame:
    """Add a user ID column for each `id_column=name_column` pair, null where no user matches."""
    person_names = rows.select(F.explode(F.array(*names.values())).alias("person_name"))
    matches = match_users(
        distinct_keys(person_names, "person_name"),
        users,
        "person_name",
        token("person_name"),
    )
    if len(names) > 1:
        matches = materialize(matches.select("person_name", "user_id"))
    for id_column, name_column in names.items():
        id_lookup = map_columns(
            matches, **{name_column: "person_name", id_column: "user_id"}
        )
        rows = lookup_join(rows, id_lookup, name_column)
    return rows


def match_employees(
    names: DataFrame, employees: DataFrame, given_name: Column, surname: Column
) -> DataFrame:
    """Match names to payroll records by substring, first on `surname` and then on `given_name`.

    Adds `surname_matches`, `full_matches` and `employee_id`. The ID comes from the surname match
    if it is unique, and is otherwise the lowest ID among the full-name matches.
    """
    keyed_df = names.withColumns(
        {
            "given_key": F.lower(given_name),
            "surname_key": empty_to_null(F.lower(surname)),
        }
    )
    employee_names = map_columns(
        employees, "employee_id", first=F.lower("first_name"), last=F.lower("last_name")
    )
    by_first_name = materialize(
        keep_keys(
            explode_substrings(employee_names, "last", keyed_df, "surname_key"),
            keyed_df,
            "surname_key",
        )
        .groupBy("surname_key", "first")
        .agg(F.count("*").alias("lines"), F.min("employee_id").alias("employee_id"))
    )
    by_surname = by_first_name.groupBy("surname_key").agg(
        F.sum("lines").alias("surname_matches"),
        F.min("employee_id").alias("surname_id"),
    )
    by_full_name = (
        explode_substrings(by_first_name, "first", keyed_df, "given_key")
        .groupBy("surname_key", "given_key")
        .agg(
            F.sum("lines").alias("full_matches"), F.min("employee_id").alias("full_id")
        )
    )
    matched_df = lookup_join(keyed_df, by_surname, "surname_key")
    matched_df = lookup_join(
        matched_df, prevent_broadcast(by_full_name), ["surname_key", "given_key"]
    )
    is_unique_surname = F.col("surname_matches") == 1
    return map_columns(
        fill_defaults(matched_df, {"surname_matches": 0, "full_matches": 0}),
        *names.columns,
        "surname_matches",
        "full_matches",
        employee_id=F.when(is_unique_surname, F.col("surname_id")).otherwise(
            F.col("full_id")
        ),
    )


def resolve_employee(
    rows: DataFrame,
    employees: DataFrame,
    name_column: str,
    given_name: Column,
    surname: Column,
) -> DataFrame:
    """Add `employee_id` by matching the `given_name` and `surname` parsed from `name_column`."""
    matches = match_employees(
        distinct_keys(rows, name_column), employees, given_name, surname
    )
    return lookup_join(rows, matches.select(name_column, "employee_id"), name_column)
