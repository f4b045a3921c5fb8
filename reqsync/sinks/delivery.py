"""Send JSON payloads to an external system, such as a CRM's bulk API.

Three kinds of client failure are handled. Per-record rejections are recorded. Transient errors
are retried. If the client raises on a bad record without identifying it, the batch is bisected
until that record is isolated.

Session errors are never attributed to a record. Logins are retried like any other call, expired
sessions are replaced, and a rejected login fails the delivery.
"""

import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, nullcontext
from dataclasses import dataclass
from functools import partial
from typing import ClassVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reqsync.functions.text import ColumnLike
from reqsync.sinks.loader import deduplicate_with_counts
from reqsync.sinks.tables import overwrite_table
from reqsync.task_files import register_module_by_value
from reqsync.workspace import materialize, new_scratch_path

# Takes `(key, payload)` pairs and returns, for each, the rejection reason or None if accepted.
PayloadWriter = Callable[[Sequence[tuple[str, str]]], Sequence[str | None]]

SENT = "sent"
REFUSED = "refused"
FAILED = "failed"
UNSENT = "unsent"

_TOO_MANY_FAILURES = "too many failures in a row"


class Receiver(ABC):
    """A writer that needs a per-task session, or a commit step after all tasks finish.

    Both methods receive `staging`, an initially empty shared directory unique to this delivery.
    If the writer raises one of the `expired` errors, the call is retried in a new session.
    """

    expired: ClassVar[tuple[type[Exception], ...]] = ()

    @abstractmethod
    def connect(self, staging: str) -> AbstractContextManager[PayloadWriter]:
        """Open a writer on the executor for a task to use until its session expires.

        A task with nothing to send does not connect.
        """

    def commit(self, spark: SparkSession, staging: str) -> None:
        """Commit the payloads written by the tasks."""


Writer = PayloadWriter | Receiver


@dataclass(frozen=True)
class SendPolicy:
    """Batching, retry and concurrency settings for a writer.

    Each call sends up to `call_size` payloads. On a transient error (one of `passing`) it is tried
    up to `max_attempts` times, with exponential backoff starting at `first_pause` seconds.
    `connections` is the number of concurrent tasks and defaults to one per core.

    A systemic error, such as a revoked permission, would fail every record at a cost of about two
    calls each. `max_failures_in_a_row` is a circuit breaker, disabled by default: if more payloads
    than this fail in a task with no successful call in between, it is treated as an outage.
    """

    passing: tuple[type[Exception], ...] = (ConnectionError, TimeoutError)
    max_attempts: int = 5
    first_pause: float = 0.5
    call_size: int = 200
    connections: int | None = None
    max_failures_in_a_row: int | None = None

    def __post_init__(self) -> None:
        if self.max_attempts < 1 or self.call_size < 1:
            raise ValueError("max_attempts and call_size must be at least 1")
        if (self.max_failures_in_a_row or 0) < 0:
            raise ValueError("max_failures_in_a_row must not be negative")


class _SessionExpiredError(Exception):
    """Wraps a receiver's `expired` errors, which are treated as transient under any policy."""


class SessionError(Exception):
    """A login was rejected or an expired session failed to close. Fails the task."""


class OutageError(Exception):
    """The policy's retry or failure limit was exceeded. `receipts` shows what was delivered."""

    def __init__(self, message: str, receipts: DataFrame):
        super().__init__(message)
        self.receipts = receipts


def delivery_key(*columns: ColumnLike) -> Column:
    """Hash `columns` into a hex idempotency key that is stable across retries."""
    return F.sha2(F.to_json(F.struct(*columns)), 256).alias("delivery_key")


def deliver(
    df: DataFrame, writer: Writer, output_dir: str, policy: SendPolicy = SendPolicy()
) -> DataFrame:
    """Send each row's `payload` to `writer` on the executors and return the stored receipts.

    A receipt is the input row plus its `outcome`: `sent`, `refused` by the writer, or `failed` if
    sending the payload alone raised a non-transient error. `refusal` holds the reason, and neither
    case affects other rows. During an outage, a task marks its remaining rows `unsent`, and
    `OutageError` is raised after the receipts are stored.

    A payload may be delivered more than once, always with the same `delivery_key`. If that column
    is missing, it is derived from all columns plus the row's index among its duplicates, so a
    receiver can distinguish a duplicate row from a retry.
    """
    spark = df.sparkSession
    receiver = writer if isinstance(writer, Receiver) else _FunctionReceiver(writer)
    if "delivery_key" not in df.columns:
        copy_no = F.explode(F.sequence(F.lit(1), "copies"))
        numbered_df = deduplicate_with_counts(df, df.columns).withColumn(
            "copy_no", copy_no
        )
        df = numbered_df.select(*df.columns, delivery_key(*df.columns, "copy_no"))
    staging = new_scratch_path(spark, "delivery")
    num_connections = policy.connections or spark.sparkContext.defaultParallelism
    results_df = materialize(
        df.repartition(num_connections, "delivery_key").mapInArrow(
            partial(_send_partition, receiver, staging, policy),
            StructType(list(df.schema))
            .add("outcome", "string")
            .add("refusal", "string"),
        )
    )
    receiver.commit(spark, staging)
    is_delivered = F.col("outcome") == SENT
    receipts = overwrite_table(
        results_df.withColumn("delivered", is_delivered), f"{output_dir}/receipts"
    )
    unsent_df = receipts.filter(F.col("outcome") == UNSENT)
    unsent_count, error = unsent_df.agg(F.count("*"), F.min("refusal")).first()
    if unsent_count:
        attempts_prefix = (
            ""
            if error.startswith(_TOO_MANY_FAILURES)
            else f"{policy.max_attempts} attempts: "
        )
        raise OutageError(
            f"{unsent_count} unsent after {attempts_prefix}{error}", receipts
        )
    return receipts


@dataclass(frozen=True)
class _FunctionReceiver(Receiver):
    writer: PayloadWriter

    def connect(self, staging: str) -> AbstractContextManager[PayloadWriter]:
        return nullcontext(self.writer)


class Session(ExitStack):
    """Wraps a receiver as a writer that connects lazily and reconnects after session expiry."""

    def __init__(self, receiver: Receiver, staging: str, policy: SendPolicy):
        super().__init__()
        self._receiver = receiver
        self._staging = staging
        self._passing = policy.passing
        self._writer: PayloadWriter | None = None

    def __call__(self, payloads: Sequence[tuple[str, str]]) -> Sequence[str | None]:
        if self._writer is None:
            self._writer = self._connect()
        try:
            return self._writer(payloads)
        except self._receiver.expired as error:
            self._writer = None
            raise _SessionExpiredError(_format_error(error)) from error

    def _connect(self) -> PayloadWriter:
        try:
            self.close()
        except Exception as error:
            # Payloads accepted in that session may be lost, so the whole task must be retried.
            raise SessionError(_format_error(error)) from error
        try:
            return self.enter_context(self._receiver.connect(self._staging))
        except self._passing:
            raise
        except Exception as error:
            raise SessionError(_format_error(error)) from error


class Sender:
    """Sends one task's payloads to a writer, making no further calls after an outage."""

    def __init__(self, writer: PayloadWriter, policy: SendPolicy):
        self._writer, self._policy = writer, policy
        self._passing = (_SessionExpiredError, *policy.passing)
        self._outage: str | None = None
        self._failures_in_a_row = 0

    def send(self, payloads: Sequence[tuple[str, str]]) -> list[tuple[str, str | None]]:
        """Send payloads in batches and return each one's outcome, with a reason if not sent."""
        batch_size = self._policy.call_size
        batches = (
            payloads[start : start + batch_size]
            for start in range(0, len(payloads), batch_size)
        )
        return [result for batch in batches for result in self._settle(batch)]

    def _settle(
        self, payloads: Sequence[tuple[str, str]]
    ) -> list[tuple[str, str | None]]:
        if self._outage is not None:
            return [(UNSENT, self._outage)] * len(payloads)
        try:
            rejections = self._call(payloads)
        except SessionError:
            raise
        except self._passing as error:
            self._outage = _format_error(error)
            return self._settle(payloads)
        except Exception as error:
            if len(payloads) == 1:
                return [self._blame(_format_error(error))]
            midpoint = len(payloads) // 2
            return self._settle(payloads[:midpoint]) + self._settle(payloads[midpoint:])
        if len(rejections) != len(payloads):
            raise ValueError(
                f"the writer answered {len(rejections)} of {len(payloads)} payloads"
            )
        self._failures_in_a_row = 0
        return [(SENT if reason is None else REFUSED, reason) for reason in rejections]

    def _blame(self, reason: str) -> tuple[str, str]:
        """Mark an isolated payload as failed, or as unsent if it trips the circuit breaker."""
        if self._failures_in_a_row == self._policy.max_failures_in_a_row:
            self._outage = f"{_TOO_MANY_FAILURES}: {reason}"
            return UNSENT, self._outage
        self._failures_in_a_row += 1
        return FAILED, reason

    def _call(self, payloads: Sequence[tuple[str, str]]) -> Sequence[str | None]:
        for attempt in range(self._policy.max_attempts - 1):
            try:
                return self._writer(payloads)
            except self._passing:
                time.sleep(self._policy.first_pause * 2**attempt)
        return self._writer(payloads)


def _format_error(error: Exception) -> str:
    return f"{type(error).__name__}: {error}"


def _send_partition(
    receiver: Receiver,
    staging: str,
    policy: SendPolicy,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    with Session(receiver, staging, policy) as writer:
        sender = Sender(writer, policy)
        for batch in filter(len, batches):
            keys, payloads = (
                batch["delivery_key"].to_pylist(),
                batch["payload"].to_pylist(),
            )
            outcomes, reasons = zip(*sender.send(list(zip(keys, payloads))))
            batch = batch.append_column("outcome", pa.array(outcomes, pa.string()))
            yield batch.append_column("refusal", pa.array(reasons, pa.string()))


register_module_by_value(__name__)
