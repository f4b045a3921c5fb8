"""Shared test helpers and assertions. All people and clients are fictional."""

from collections import Counter
from collections.abc import Iterable
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession


def to_multiset(rows: DataFrame | Iterable, *columns: str) -> Counter:
    """Return rows as a multiset of tuples, with floats rounded to 12 significant digits."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(
        tuple(
            float(f"{value:.12g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"surplus {unexpected[:3]}, missing {missing[:3]}"


def values(df: DataFrame, column: str) -> list:
    """Collect a column's values, sorted with nulls last."""
    column_values = [row[0] for row in df.select(column).collect()]
    return sorted(column_values, key=lambda value: (value is None, value))


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an instrumented `df` and an accumulator incremented each time Spark computes a row."""
    read_counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            read_counter.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), read_counter


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        source = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{source}'")
    return connection


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
