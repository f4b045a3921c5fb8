"""Storage for batches pending review."""

import uuid
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reqsync.operators.joins import lookup_join
from reqsync.sinks.tables import KeyedTable, partitioned_writer, read_snapshot
from reqsync.workspace import materialize


class ReviewStore:
    """A store of batches keyed by `batch_id` and partitioned by `feed` and `run_date`.

    Publishing appends rows under a new publication ID, then points their batches at that ID. This
    makes batch updates atomic and avoids rewriting a whole date partition to replace one batch.
    To purge superseded rows, publish the result of `read()` to a new store.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self._spark = spark
        self._rows_path = f"{root}/rows"
        self._columns = schema.names
        self._stored_schema = StructType(list(schema)).add("publication", "string")
        pointer_schema = StructType([schema["batch_id"]]).add("publication", "string")
        self._current = KeyedTable(
            spark, f"{root}/current", ["batch_id"], pointer_schema
        )

    def publish(self, df: DataFrame, batch_ids: DataFrame | None = None) -> None:
        """Create or replace the batches in `df`, and clear any `batch_ids` with no rows in it."""
        publication_id = F.lit(uuid.uuid4().hex)
        self._append(df, publication_id)
        batches = df.select("batch_id")
        if batch_ids is not None:
            batches = batches.union(batch_ids.select("batch_id"))
        self._current.upsert(
            batches.distinct().withColumn("publication", publication_id)
        )

    def publish_in_turn(self, df: DataFrame, order_column: str) -> None:
        """Write all rows in one pass, then publish each `order_column` group in ascending order."""
        publication_id = F.concat_ws("-", F.lit(uuid.uuid4().hex), order_column)
        self._append(df, publication_id)
        pointers = materialize(df.select("batch_id", order_column).distinct())
        for (value,) in (
            pointers.select(order_column).distinct().orderBy(order_column).collect()
        ):
            group_pointers = pointers.filter(F.col(order_column).eqNullSafe(value))
            self._current.upsert(
                group_pointers.withColumn("publication", publication_id)
            )

    def read(self, feed: str | None = None, run_date: date | None = None) -> DataFrame:
        """Return the current rows, pruning partitions by `feed` and `run_date` if given."""
        df = read_snapshot(self._spark, self._rows_path, self._stored_schema)
        for column, value in (("feed", feed), ("run_date", run_date)):
            if value is not None:
                df = df.filter(F.col(column) == value)
        current_df = lookup_join(
            df, self._current.read(), ["batch_id", "publication"], "left_semi"
        )
        # Empty partition values are read back as null. `feed` is never null, so restore them.
        return current_df.fillna("", "feed").select(*self._columns)

    def _append(self, df: DataFrame, publication_id: Column) -> None:
        output_df = df.select(*self._columns, publication_id.alias("publication"))
        partitioned_writer(output_df, ["feed", "run_date"]).mode("append").parquet(
            self._rows_path
        )
