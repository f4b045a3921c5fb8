"""Projections and filters."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqsync.functions.classify import is_recent
from reqsync.functions.text import ColumnLike, as_column, contains_any
from reqsync.layouts import DELIVERY_COLUMNS


def rename_columns_by_position(
    rows: DataFrame, names: Sequence[str], exclude: Sequence[str] = DELIVERY_COLUMNS
) -> DataFrame:
    """Rename an export's columns by position, raising ValueError on a column count mismatch.

    Columns in `exclude` are not part of the export and keep their names.
    """
    column_count = sum(column not in exclude for column in rows.columns)
    if column_count != len(names):
        raise ValueError(
            f"the export has {column_count} columns, but its layout has {len(names)}"
        )
    name_iter = iter(names)
    return rows.toDF(
        *(column if column in exclude else next(name_iter) for column in rows.columns)
    )


def map_columns(rows: DataFrame, *columns: str, **sources: ColumnLike) -> DataFrame:
    """Select `columns`, then one column per `target=source` keyword. Sources may be reused."""
    return rows.select(
        *columns, *(as_column(source).alias(name) for name, source in sources.items())
    )


def add_constants(rows: DataFrame, values: Mapping[str, str | None]) -> DataFrame:
    """Add a string literal column for each entry in `values`, unless the column already exists."""
    missing = values.keys() - set(rows.columns)
    return rows.withColumns(
        {name: F.lit(values[name]).cast("string") for name in sorted(missing)}
    )


def fill_defaults(rows: DataFrame, defaults: Mapping[str, Any]) -> DataFrame:
    return rows.withColumns(
        {name: F.coalesce(name, F.lit(defaults[name])) for name in defaults}
    )


def apply_overrides(
    rows: DataFrame, rules: Iterable[tuple[Column, Mapping[str, Any]]]
) -> DataFrame:
    """Apply `(condition, {column: value})` override rules.

    All rules are evaluated against the original input, and the last match takes precedence.
    """
    updates: dict[str, Column] = {}
    for condition, values in rules:
        for name, value in values.items():
            updates[name] = F.when(condition, value).otherwise(
                updates.get(name, F.col(name))
            )
    return rows.withColumns(updates)


def mask_owner(
    rows: DataFrame,
    name_column: ColumnLike,
    substrings: Iterable[str],
    target_columns: Iterable[str],
    fill_value: str | None,
) -> DataFrame:
    """Set `target_columns` to `fill_value` where `name_column` contains any of `substrings`.

    No rows are dropped.
    """
    return apply_overrides(
        rows,
        [
            (
                contains_any(name_column, substrings),
                dict.fromkeys(target_columns, fill_value),
            )
        ],
    )


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns` (all columns by default).

    Unlike `dropna`, this supports predicate pushdown.
    """
    return rows.filter(reduce(and_, map(F.isnotnull, columns or rows.columns)))


def filter_not_in(rows: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Drop rows where `column` is in `values`. Unlike SQL's NOT IN, this keeps nulls."""
    return rows.filter(F.col(column).isNull() | ~F.col(column).isin(list(values)))


def filter_recent(
    rows: DataFrame, column: str, as_of: ColumnLike, days: int
) -> DataFrame:
    return rows.filter(is_recent(column, as_of, days))


def filter_days(rows: DataFrame, column: str, days: Iterable[date] | None) -> DataFrame:
    """Return the rows for the given dates, or all rows if `days` is None."""
    return rows if days is None else rows.filter(F.col(column).isin(list(days)))


def count_by_day(rows: DataFrame, column: ColumnLike) -> dict[date, int]:
    """Count rows per date in `column`. Collecting is safe, as there is only one row per date."""
    return dict(
        filter_not_null(map_columns(rows, day=column)).groupBy("day").count().collect()
    )


def list_days(rows: DataFrame, column: ColumnLike) -> list[date]:
    return sorted(count_by_day(rows, column))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def build_payload(fields: Sequence[str], omit_when: Mapping[str, Column]) -> Column:
    """Serialize string `fields` as a JSON object with explicit nulls.

    A field in `omit_when` is omitted from the object where its condition is true.
    """
    if not omit_when:
        return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    (field, condition), *remaining_rules = omit_when.items()
    without_field = build_payload(
        [name for name in fields if name != field], dict(remaining_rules)
    )
    return F.when(condition, without_field).otherwise(
        build_payload(fields, dict(remaining_rules))
    )
