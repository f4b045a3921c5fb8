"""Directory-based Parquet tables. Appends can run concurrently; other writes must be serialized."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter
from pyspark.sql.types import StructType

from reqsync.operators.joins import distinct_keys
from reqsync.operators.shape import filter_days
from reqsync.sources.tables import empty_table
from reqsync.workspace import draft_folder, exists, list_names, rename_if_absent

_SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

# Prefix of the marker file that identifies a bucketed table. The suffix is the bucket count.
BUCKETS_MARKER_PREFIX = "_buckets-"

# Matches every name except Spark's `part-` files and hidden marker files.
_NON_TABLE_FILES_GLOB = "{[!p_.],p[!a],pa[!r],par[!t],part[!-]}*"


def partitioned_writer(rows: DataFrame, by: Sequence[str]) -> DataFrameWriter:
    """Return a writer partitioned on `by`, rebalanced to avoid small files and skewed tasks."""
    return rows.hint("rebalance", *by).write.partitionBy(*by)


def read_snapshot(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a snapshot that later appends do not affect. A missing table is read as empty."""
    if not exists(spark, path):
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether `overwrite_table` finished writing `path`, based on its `_SUCCESS` marker."""
    return exists(spark, f"{path}/_SUCCESS")


def overwrite_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table with `rows` and return a snapshot of the result.

    Raises `FileExistsError` if `path` contains non-table files, so a wrong path cannot delete them.
    """
    if non_table_files := list_names(rows.sparkSession, path, _NON_TABLE_FILES_GLOB):
        raise FileExistsError(f"{path} is not a table: it holds {non_table_files[0]}")
    rows.write.option(_SUCCESS_MARKER_CONF, "true").mode("overwrite").parquet(path)
    return read_snapshot(rows.sparkSession, path, rows.schema)


def write_partition(rows: DataFrame, path: str, column: str, value: int | str) -> None:
    """Overwrite the `<column>=<value>` partition with `rows`. Empty input creates no partition.

    Files are staged separately and then moved into place, so an interrupted write leaves no
    partial output for a later write to commit.
    """
    writer = rows.withColumn(column, F.lit(value)).write.partitionBy(column)
    writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(path)


def append_rows(
    rows: DataFrame,
    path: str,
    after: int | None = None,
    by: Sequence[str] = (),
    save: Callable[[DataFrameWriter, str], None] = DataFrameWriter.parquet,
) -> bool:
    """Append `rows` to an append-only table under the next write number. Empty input is a no-op.

    Files are partitioned on `by`, staged, and committed with a single rename. If `rows` was derived
    from the table, pass the `get_last_write_number` result from before the read as `after` for
    optimistic concurrency control: if another write has committed since, nothing is appended and
    the function returns False.
    """
    spark = rows.sparkSession
    with draft_folder(spark, path) as staging_dir:
        writer = rows.withColumn("write_no", F.lit(0)).write.partitionBy(
            "write_no", *by
        )
        save(writer, f"{staging_dir}/rows")
        staged_path = f"{staging_dir}/rows/write_no=0"
        while exists(spark, staged_path):
            last_write_no = get_last_write_number(spark, path)
            if after not in (None, last_write_no):
                return False
            rename_if_absent(spark, staged_path, f"{path}/write_no={last_write_no + 1}")
    return True


def get_last_write_number(spark: SparkSession, path: str) -> int:
    """Return the latest write number of an append-only table, or 0 if it has no writes."""
    return max(list_live_writes(spark, path), default=0)


def read_appended(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read a snapshot of an append-only table. A table with no writes is read as empty."""
    folders = list(list_live_writes(spark, path).values())
    return (
        spark.read.load(folders, file_format, schema)
        if folders
        else empty_table(spark, schema)
    )


def compact_appended(spark: SparkSession, path: str) -> int:
    """Write a compacted copy of an append-only table and return the last `write_no` it covers.

    `read_appended` uses the copy instead of the original writes, which can then be archived.
    External readers ignore the copy's hidden directory and continue to read the original writes.
    """
    live_writes = list_live_writes(spark, path)
    if not live_writes:
        raise FileNotFoundError(f"{path} is not an append-only table")
    if list_names(spark, path, f"{BUCKETS_MARKER_PREFIX}*"):
        raise ValueError(f"a copy of {path} would lose its buckets")
    compacted_path = f"{path}/_compacted/write_no={max(live_writes)}"
    if compacted_path not in live_writes.values():
        partition_dirs = (
            list_names(spark, folder, "*=*") for folder in live_writes.values()
        )
        by = sorted(
            set.intersection(
                *({name.split("=")[0] for name in names} for names in partition_dirs)
            )
        )
        patterns = {name: rf"/{name}=([^/]*)/[^/]*\z" for name in by}
        rows = spark.read.parquet(
            *live_writes.values(), recursiveFileLookup=True
        ).withColumns(
            {
                name: F.regexp_extract("_metadata.file_path", patterns[name], 1)
                for name in by
            }
        )
        partitioned_writer(rows, by).option(_SUCCESS_MARKER_CONF, "true").parquet(
            compacted_path, "overwrite"
        )
    return max(live_writes)


def _list_numbered_partitions(
    spark: SparkSession, path: str, column: str
) -> dict[int, str]:
    """Return the `<column>=<number>` partition paths keyed by number, in descending order."""
    numbers = (
        int(name.partition("=")[2]) for name in list_names(spark, path, f"{column}=*")
    )
    return {
        number: f"{path}/{column}={number}" for number in sorted(numbers, reverse=True)
    }


def list_live_writes(spark: SparkSession, path: str) -> dict[int, str]:
    """Map write numbers to paths for the latest complete compaction, if any, and later writes."""
    writes = _list_numbered_partitions(spark, path, "write_no")
    for write_no, compacted_path in _list_numbered_partitions(
        spark, f"{path}/_compacted", "write_no"
    ).items():
        if is_complete(spark, compacted_path):
            return {write_no: compacted_path} | {
                n: folder for n, folder in writes.items() if n > write_no
            }
    return writes


def overwrite_partitions(
    rows: DataFrame,
    path: str,
    by: Sequence[str],
    target_partitions: Iterable[tuple] = (),
    file_format: str = "parquet",
    **options: Any,
) -> None:
    """Overwrite the partitions present in `rows` using dynamic partition overwrite.

    `target_partitions` lists the partitions this run is responsible for. Any that receive no rows
    have their existing data files removed, so no stale batches remain.
    """

    def list_data_files(folder: str) -> list[str]:
        return list_names(rows.sparkSession, folder, "part-*")

    folders = (
        "/".join([path, *map("{}={}".format, by, values)])
        for values in target_partitions
    )
    existing_files = {
        folder: names for folder in folders if (names := list_data_files(folder))
    }
    writer = partitioned_writer(rows, by).option("partitionOverwriteMode", "dynamic")
    writer.save(path, file_format, "overwrite", **options)
    for folder, names in existing_files.items():
        # File names are unique per write, so unchanged names mean the partition is stale.
        # An empty partitioned write clears it without creating a data file.
        if list_data_files(folder) == names:
            rows.limit(0).write.partitionBy(*by).save(
                folder, file_format, "overwrite", **options
            )


def overwrite_date_partitions(
    rows: DataFrame, path: str, run_dates: Sequence[date]
) -> DataFrame:
    """Overwrite the partitions for `run_dates` with `rows` and return a snapshot of those dates."""
    overwrite_partitions(
        rows, path, ["run_date"], [(run_date,) for run_date in run_dates]
    )
    return filter_days(
        read_snapshot(rows.sparkSession, path, rows.schema), "run_date", run_dates
    )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table on plain Parquet, with one current row per key.

    Each upsert writes only its own rows as a new numbered version. Readers take each key from the
    latest complete version that contains it, so an interrupted write has no effect.
    Every `full_every`-th version is a full snapshot, which limits the number of versions to scan
    and allows earlier ones to be archived.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    schema: StructType
    full_every: int = 16

    def upsert(self, rows: DataFrame, version: int | None = None) -> bool:
        """Upsert `rows` (one per key). Return False if the table is at or past `version`."""
        live_versions = self._live_versions()
        latest_version = max(live_versions, default=-1)
        version = latest_version + 1 if version is None else version
        if version <= latest_version:
            return False
        rows = rows.select(*self.schema.names)
        if live_versions and version % self.full_every == 0:
            changes = rows.withColumn("version", F.lit(version))
            rows = self._newest(self._history(live_versions).union(changes))
        overwrite_table(rows, self._folder(version))
        return True

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtering to the keys in `among` before merging."""
        live_versions = self._live_versions()
        if not live_versions:
            return empty_table(self.spark, self.schema)
        history = self._history(live_versions)
        if among is not None:
            history = history.join(
                distinct_keys(among, self.keys), list(self.keys), "left_semi"
            )
        return (
            self._newest(history)
            if len(live_versions) > 1
            else history.select(*self.schema.names)
        )

    def _folder(self, version: int) -> str:
        return f"{self.path}/version={version}"

    def _live_versions(self) -> list[int]:
        live_versions = []
        for version, folder in _list_numbered_partitions(
            self.spark, self.path, "version"
        ).items():
            if is_complete(self.spark, folder):
                live_versions.append(version)
                if version % self.full_every == 0:
                    break
        return live_versions

    def _history(self, versions: Sequence[int]) -> DataFrame:
        reader = self.spark.read.schema(
            StructType(list(self.schema)).add("version", "long")
        )
        return reader.option("basePath", self.path).parquet(
            *map(self._folder, versions)
        )

    def _newest(self, history: DataFrame) -> DataFrame:
        values = F.struct(
            *(name for name in self.schema.names if name not in self.keys)
        )
        latest_df = history.groupBy(*self.keys).agg(
            F.max_by(values, "version").alias("newest")
        )
        return latest_df.select(*self.keys, "newest.*").select(*self.schema.names)
