"""A receiver that writes payloads to a folder as JSON Lines for a downstream system.

Each task attempt writes its own immutable file to the delivery's staging directory. The commit is
a Spark job that deduplicates by key, drops keys that are already stored and publishes the rest
atomically. The cost is therefore linear in the number of payloads, and the result does not depend
on how a retry is partitioned or whether an abandoned task is still running.
"""

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reqsync.operators.joins import anti_join_unique_keys, intersect_keys
from reqsync.sinks.delivery import PayloadWriter, Receiver
from reqsync.sinks.tables import append_rows, get_last_write_number, read_appended
from reqsync.task_files import create_file, register_module_by_value
from reqsync.workspace import exists

# Safe to replace: in valid JSON, a literal line break can only be whitespace.
_NEWLINES_TO_SPACES = str.maketrans("\r\n", "  ")


@dataclass(frozen=True)
class FolderWriter(Receiver):
    """Stores the first payload for each key in `folder`, which multiple deliveries may share.

    Rejects records with a null `required` field or a string exceeding its `max_lengths` limit.
    """

    folder: str
    required: Sequence[str] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)

    @contextmanager
    def connect(self, staging: str) -> Iterator[PayloadWriter]:
        write_errors: list[OSError] = []

        def write_batch(payloads: Sequence[tuple[str, str]]) -> list[str | None]:
            rejections = self.judge(payloads)
            accepted = [
                pair for pair, reason in zip(payloads, rejections) if reason is None
            ]
            try:
                file.write(
                    "".join(_format_json_line(*pair) for pair in accepted).encode()
                )
            except OSError as error:
                write_errors.append(error)
            return rejections

        with create_file(f"{staging}/{uuid.uuid4().hex}.jsonl") as file:
            yield write_batch
            # I/O errors are not caused by a payload, so fail the task attempt and let Spark retry.
            if write_errors:
                raise write_errors[0]

    def judge(self, payloads: Sequence[tuple[str, str]]) -> list[str | None]:
        """Return each payload's rejection reason, or None. If this raises, the batch is not stored."""
        return [self._refusal(json.loads(payload)) for _, payload in payloads]

    def commit(self, spark: SparkSession, staging: str) -> None:
        if not exists(spark, staging):
            return
        key = F.get_json_object("value", "$.key")
        staged_df = (
            spark.read.text(staging).withColumn("key", key).dropDuplicates(["key"])
        )
        while True:
            read_version = get_last_write_number(spark, self.folder)
            existing_keys = read_appended(
                spark, self.folder, StructType().add("key", "string"), "json"
            )
            new_df = anti_join_unique_keys(
                staged_df, intersect_keys(existing_keys, staged_df, "key"), "key"
            )
            if append_rows(
                new_df.select("value"),
                self.folder,
                read_version,
                save=DataFrameWriter.text,
            ):
                return

    def _refusal(self, record: dict) -> str | None:
        errors = [
            f"missing {field_name}"
            for field_name in self.required
            if record.get(field_name) is None
        ]
        errors += [
            f"{field_name} has over {limit} characters"
            for field_name, limit in self.max_lengths.items()
            if len(record.get(field_name) or "") > limit
        ]
        return ", ".join(errors) or None


def read_delivered(spark: SparkSession, folder: str, record_ddl: str) -> DataFrame:
    """Read a `FolderWriter`'s output as `delivery_key` plus the fields in `record_ddl`."""
    schema = (
        StructType().add("key", "string").add("record", StructType.fromDDL(record_ddl))
    )
    delivered_df = read_appended(spark, folder, schema, "json")
    return delivered_df.select(F.col("key").alias("delivery_key"), "record.*")


def _format_json_line(key: str, payload: str) -> str:
    return f'{{"key":{json.dumps(key)},"record":{payload.translate(_NEWLINES_TO_SPACES)}}}\n'


# Register the whole package: the class is pickled by value and `commit` uses other modules.
register_module_by_value(__name__.partition(".")[0])
