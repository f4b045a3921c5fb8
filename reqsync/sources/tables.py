"""Table readers that use Spark's built-in data sources."""

from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reqsync.layouts import UTF_8
from reqsync.workspace import run_concurrently

# Without `charToEscapeQuoteEscaping`, the reader drops a NUL character that precedes a quote.
_CSV_ESCAPE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return run_concurrently(
        spark, *(partial(read_table, spark, data_dir, name) for name in names)
    )


def single_row_table(spark: SparkSession) -> DataFrame:
    """Return a single-row DataFrame for selecting literals."""
    return spark.range(1, numPartitions=1)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*columns).limit(0)


def scan_csv(
    spark: SparkSession, path: str, schema: StructType, encoding: str = UTF_8
) -> DataFrame:
    """Read CSV files that share a schema. Fails if a header does not match `schema`."""
    reader = spark.read.options(
        **_CSV_ESCAPE_OPTIONS, multiLine=True, encoding=encoding
    )
    return reader.csv(path, schema, header=True, enforceSchema=False)


def query_temp_view(
    df: DataFrame, name: str, query: str, args: Mapping[str, Any]
) -> DataFrame:
    """Create or replace the temp view `name` from `df`, then run `query` against it.

    `args` are bound as named parameters (`:param`) and are never interpolated into the SQL text.
    """
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(query, args=dict(args))
