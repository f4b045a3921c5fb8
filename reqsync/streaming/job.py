"""Base class for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from reqsync.sinks.key_tables import RangePartitionedTable
from reqsync.sinks.tables import KeyedTable


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under `output`.

    Spark retries the last micro-batch after a failure, so `write` must be idempotent.
    No job sets a watermark, so late rows are never dropped. Create custom input streams in
    `stream_session`, which has the job's configuration.
    """

    input_schema: str
    output_mode = "append"

    def __init__(self, spark: SparkSession, output: str):
        self.spark = self.stream_session = spark
        self.output = output

    def read_inbox(self, inbox: str) -> DataFrame:
        """Read the Parquet files in `inbox` as a stream, using the job's input schema."""
        return self.stream_session.readStream.schema(self.input_schema).parquet(inbox)

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream

    @abstractmethod
    def write(self, batch_df: DataFrame, batch_no: int) -> None:
        """Write one micro-batch of the transformed stream."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    def start(self, stream: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start or resume the query with a trigger such as `processingTime="5 minutes"`."""
        return (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.output}/progress")
            .foreachBatch(self.write)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream, availableNow=True).awaitTermination()

    def ranged_table(
        self, name: str, keys: Sequence[str], schema: str
    ) -> RangePartitionedTable:
        return RangePartitionedTable(
            self.spark, f"{self.output}/{name}", keys, StructType.fromDDL(schema)
        )

    def keyed_table(self, name: str, keys: Sequence[str], schema: str) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.output}/{name}", keys, StructType.fromDDL(schema)
        )
