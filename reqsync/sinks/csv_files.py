"""CSV review files, partitioned by feed and date as `feed=<feed>/stamp=<yyyyMMdd>`."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from reqsync.functions.dates import format_date_stamp, extract_file_date
from reqsync.functions.numbers import format_without_exponent
from reqsync.functions.text import empty_to_null
from reqsync.layouts import MAX_SHEET_ROWS, display_header
from reqsync.sinks.tables import overwrite_partitions
from reqsync.sources.folder_tree import list_files
from reqsync.sources.tables import empty_table, scan_csv
from reqsync.workspace import exists

_PARTITION_COLUMNS = ("feed", "stamp")

# Spark's defaults would trim spaces, escape with backslashes and rewrite line breaks.
_LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "quoteAll": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(
    df: DataFrame,
    root: str,
    columns: Sequence[str],
    runs: Iterable[tuple[str, date]] = (),
) -> None:
    """Write `columns` with their display headers, overwriting the matching partitions.

    `df` must have `feed` and `run_date` columns. Any `(feed, date)` partition in `runs` that has
    no rows is cleared, including files written by an earlier attempt.
    """
    partition_cols = ["feed", format_date_stamp("run_date").alias("stamp")]
    dtypes = dict(df.dtypes)
    data_cols = [
        format_without_exponent(name) if dtypes[name] == "double" else name
        for name in columns
    ]
    output_df = df.select(*partition_cols, *data_cols).toDF(
        *_PARTITION_COLUMNS, *map(display_header, columns)
    )
    run_partitions = [(feed, f"{run_date:%Y%m%d}") for feed, run_date in runs]
    options = _LOSSLESS_CSV_OPTIONS | {"maxRecordsPerFile": MAX_SHEET_ROWS}
    overwrite_partitions(
        output_df, root, _PARTITION_COLUMNS, run_partitions, "csv", **options
    )


def read_csv(spark: SparkSession, root: str, columns: Sequence[str]) -> DataFrame:
    """Read `columns` and the partition columns as strings. Empty values become null."""
    headers = [*map(display_header, columns), *_PARTITION_COLUMNS]
    schema = StructType([StructField(header, StringType()) for header in headers])
    raw_df = (
        scan_csv(spark, root, schema)
        if exists(spark, root)
        else empty_table(spark, schema)
    )
    return raw_df.select(
        *_PARTITION_COLUMNS,
        *(empty_to_null(display_header(name)).alias(name) for name in columns),
    )


def list_csv_files(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """List a feed's CSV files with their `run_date`."""
    files = list_files(spark, f"{root}/feed={feed}", missing_ok=True)
    return files.filter(F.col("file_name").endswith(".csv")).withColumn(
        "run_date", extract_file_date("folder")
    )
