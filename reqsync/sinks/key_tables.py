"""Append-only tables optimized for key lookups rather than full scans."""

import hashlib
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reqsync.operators.joins import distinct_keys
from reqsync.sinks.tables import (
    BUCKETS_MARKER_PREFIX,
    append_rows,
    get_last_write_number,
    list_live_writes,
)
from reqsync.sources.tables import empty_table
from reqsync.workspace import qualify_path, list_names, touch

KEY_RANGE_COLUMN = "key_range"

# Keys that differ only in this many trailing characters share a range: 10,000 consecutive numbers.
RANGE_DIGITS = 4

# Ranges are hashed into this many partitions, so malformed keys cannot inflate the partition count.
RANGE_FOLDERS = 64


def key_range(key: str) -> Column:
    key_str = F.col(key).cast("string")
    prefix = F.left(key_str, F.length(key_str) - RANGE_DIGITS)
    return (
        F.pmod(F.xxhash64(prefix), F.lit(RANGE_FOLDERS))
        .cast("int")
        .alias(KEY_RANGE_COLUMN)
    )


@dataclass(frozen=True)
class RangePartitionedTable:
    """An append-only table partitioned by the key range of the last column in `keys`.

    Clients assign increasing requisition numbers, so one day's keys fall into a few ranges and the
    other partitions are pruned. Scattered keys give the same results but scan more partitions.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    schema: StructType

    def append(self, df: DataFrame) -> None:
        append_rows(
            self._with_range(df).hint("rebalance", KEY_RANGE_COLUMN),
            self.path,
            by=[KEY_RANGE_COLUMN],
        )

    def read(self) -> DataFrame:
        return self._scan(range(RANGE_FOLDERS))

    def matching(self, df: DataFrame) -> DataFrame:
        """Return stored rows whose key is in `df`, which is read twice and best materialized."""
        range_ids = [
            row[0] for row in df.select(key_range(self.keys[-1])).distinct().collect()
        ]
        return self._scan(range_ids).join(
            self._wanted(df), list(self.keys), "left_semi"
        )

    def _with_range(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.names, key_range(self.keys[-1]))

    def _wanted(self, df: DataFrame) -> DataFrame:
        return distinct_keys(df, self.keys)

    def _scan(self, range_ids: Iterable[int]) -> DataFrame:
        target_partitions = {f"{KEY_RANGE_COLUMN}={range_id}" for range_id in range_ids}
        paths = []
        for write_dir in list_live_writes(self.spark, self.path).values():
            partitions = list_names(self.spark, write_dir, f"{KEY_RANGE_COLUMN}=*")
            # An unpartitioned write may contain any key, so it cannot be pruned.
            paths += (
                [
                    f"{write_dir}/{name}"
                    for name in partitions
                    if name in target_partitions
                ]
                if partitions
                else [write_dir]
            )
        if not paths:
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)


@dataclass(frozen=True)
class BucketedTable(RangePartitionedTable):
    """A `RangePartitionedTable` whose stored rows are never shuffled, regardless of lookup size.

    Files are bucketed by `keys`, so only the lookup side of a join is shuffled. The first write
    fixes the number of `buckets` (one per core by default), which is also the number of join tasks.
    To change it or to compact small files, append `read()` to a new table. The directory is
    registered as an external table because Spark reads bucketing metadata from its catalog.
    """

    buckets: int | None = None

    def append(self, df: DataFrame) -> None:
        num_buckets = self._buckets()
        touch(self.spark, f"{self.path}/{BUCKETS_MARKER_PREFIX}{num_buckets}")

        def save_bucketed(writer: DataFrameWriter, staging_path: str) -> None:
            table_name = _catalog_name(staging_path)
            writer = writer.bucketBy(num_buckets, *self.keys).sortBy(*self.keys)
            writer.saveAsTable(
                table_name, "parquet", path=qualify_path(self.spark, staging_path)
            )
            self.spark.sql(f"DROP TABLE {table_name}")

        repartitioned_df = self._with_range(df).repartition(num_buckets, *self.keys)
        append_rows(
            repartitioned_df, self.path, by=[KEY_RANGE_COLUMN], save=save_bucketed
        )

    def _buckets(self) -> int:
        for marker in list_names(self.spark, self.path, f"{BUCKETS_MARKER_PREFIX}*"):
            return int(marker.removeprefix(BUCKETS_MARKER_PREFIX))
        return self.buckets or self.spark.sparkContext.defaultParallelism

    def _wanted(self, df: DataFrame) -> DataFrame:
        # Match the bucket count, or Spark would shuffle the join side with fewer partitions.
        return super()._wanted(df).repartition(self._buckets(), *self.keys)

    def _scan(self, range_ids: Iterable[int]) -> DataFrame:
        if not (latest_version := get_last_write_number(self.spark, self.path)):
            return empty_table(self.spark, self.schema)
        location = qualify_path(self.spark, self.path)
        keys_sql = ", ".join(self.keys)
        table_ddl = (
            f"({self.schema.toDDL()}, write_no int, {KEY_RANGE_COLUMN} int) USING parquet"
            f" PARTITIONED BY (write_no, {KEY_RANGE_COLUMN})"
            f" CLUSTERED BY ({keys_sql}) SORTED BY ({keys_sql}) INTO {self._buckets()} BUCKETS"
        )
        table_name = _catalog_name(location + table_ddl)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} {table_ddl} LOCATION ?",
            [location],
        )
        self.spark.catalog.recoverPartitions(table_name)
        partition_filter = (F.col("write_no") <= latest_version) & F.col(
            KEY_RANGE_COLUMN
        ).isin(list(range_ids))
        return (
            self.spark.table(table_name)
            .filter(partition_filter)
            .select(*self.schema.names)
        )


def _catalog_name(description: str) -> str:
    return f"reqsync_keys_{hashlib.sha256(description.encode()).hexdigest()[:32]}"
