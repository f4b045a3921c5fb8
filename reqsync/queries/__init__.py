"""Named queries that run each job on a directory of Parquet tables with the sample settings.

Each query takes `(spark, data_dir)` and returns a DataFrame. Jobs that write output use a scratch
directory that exists for the lifetime of the application. Where a query can be expressed in SQL,
`sql/<query>.sql` contains the DuckDB equivalent, and the tests compare the two results.
"""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from reqsync.layouts import KEY_COLUMNS
from reqsync.settings import parse_settings
from reqsync.sources.tables import read_tables

_HERE = resources.files(__name__)

SETTINGS = parse_settings((_HERE / "settings.toml").read_text("utf-8"))


def read_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    tables = read_tables(spark, data_dir, *(f"feed_{feed}" for feed in KEY_COLUMNS))
    return dict(zip(KEY_COLUMNS, tables))


def expected_sql() -> dict[str, str]:
    """Return the reference SQL for each query that has it, keyed by query function name."""
    sql_files = sorted((_HERE / "sql").iterdir(), key=lambda file: file.name)
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8") for file in sql_files
    }
