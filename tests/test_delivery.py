"""Tests for payload delivery to a writer, using fake clients to simulate failures."""

import importlib
import json
import random
import subprocess
import sys
import time
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark import cloudpickle

from reqsync.sinks.delivery import (
    OutageError,
    Receiver,
    Sender,
    SendPolicy,
    Session,
    SessionError,
    deliver,
)
from reqsync.sinks.folder_writer import FolderWriter, read_delivered
from reqsync.workspace import run_concurrently
from tests.support import assert_same_rows, configured, values
from tests.tables import single_column_table

NO_BACKOFF_POLICY = SendPolicy(first_pause=0)

SINGLE_CALL_CLIENT_SOURCE = """
from contextlib import nullcontext
from reqsync.sinks.delivery import Receiver

class TokenUsedUp(Exception):
    pass

class Client(Receiver):
    expired = (TokenUsedUp,)

    def connect(self, staging):
        self.has_token = True
        return nullcontext(self.write)

    def write(self, payloads):
        if not self.has_token:
            raise TokenUsedUp
        self.has_token = False
        return [None] * len(payloads)
"""


def make_keyed_payloads(count: int) -> list[tuple[str, str]]:
    return [(f"key {n}", f'{{"n":{n}}}') for n in range(count)]


def payload_table(spark, count: int):
    return single_column_table(
        spark, "payload string", [payload for _, payload in make_keyed_payloads(count)]
    )


def snapshot_part_files(folder: Path) -> dict[Path, tuple]:
    return {
        path: (path.stat().st_mtime_ns, path.read_bytes())
        for path in folder.glob("*/part-*")
    }


def make_expiring_receiver(
    events: list, login_errors=(), logout_error=None
) -> Receiver:
    """Return a receiver whose sessions expire after two calls.

    Each login consumes the next entry in `login_errors` and raises it unless it is None.
    """
    errors = list(login_errors)

    class ExpiringReceiver(Receiver):
        expired = (EOFError,)

        @contextmanager
        def connect(self, staging):
            if errors and (error := errors.pop(0)):
                raise error
            calls = []

            def write(payloads):
                calls.append(payloads)
                if len(calls) > 2:
                    raise EOFError
                events.extend(key for key, _ in payloads)
                return [None] * len(payloads)

            events.append("in")
            yield write
            if logout_error:
                raise logout_error
            events.append("out")

    return ExpiringReceiver()


def send_individually(receiver: Receiver, count: int) -> list[tuple]:
    policy = SendPolicy(max_attempts=3, first_pause=0, call_size=1)
    with Session(receiver, "staging", policy) as writer:
        return Sender(writer, policy).send(make_keyed_payloads(count))


def test_bisection_isolates_bad_payload_and_sends_others_once():
    calls, stored = [], []

    def client(payloads):
        calls.append(payloads)
        if ("key 77", '{"n":77}') in payloads:
            raise ValueError("bad field")
        stored.extend(payloads)
        return [None] * len(payloads)

    results = Sender(client, SendPolicy(call_size=128)).send(make_keyed_payloads(256))
    assert results.pop(77) == ("failed", "ValueError: bad field")
    assert set(results) == {("sent", None)} and len(set(stored)) == len(stored) == 255
    assert len(calls) == 2 + 2 * 7


@pytest.mark.parametrize("seed", range(20))
def test_outcomes_are_independent_of_batch_size_and_transient_errors(seed):
    rng, payloads, stored, consecutive_timeouts = (
        random.Random(seed),
        make_keyed_payloads(60),
        [],
        0,
    )
    expected_outcomes = {
        key: rng.choice(["sent"] * 5 + ["refused", "failed"]) for key, _ in payloads
    }

    def client(batch):
        nonlocal consecutive_timeouts
        consecutive_timeouts = (
            consecutive_timeouts + 1
            if consecutive_timeouts < 2 and rng.random() < 0.5
            else 0
        )
        if consecutive_timeouts:
            raise TimeoutError
        if any(expected_outcomes[key] == "failed" for key, _ in batch):
            raise KeyError
        stored.extend(key for key, _ in batch if expected_outcomes[key] == "sent")
        return [None if expected_outcomes[key] == "sent" else "no" for key, _ in batch]

    policy = SendPolicy(max_attempts=3, first_pause=0, call_size=rng.randint(1, 70))
    assert [outcome for outcome, _ in Sender(client, policy).send(payloads)] == [
        *expected_outcomes.values()
    ]
    assert stored == [
        key for key in expected_outcomes if expected_outcomes[key] == "sent"
    ]


def test_retries_with_exponential_backoff_and_stops_on_outage(monkeypatch):
    delays, calls = [], []
    monkeypatch.setattr(time, "sleep", delays.append)

    def client(payloads):
        calls.append(payloads)
        if len(calls) > 1:
            raise PermissionError("locked")
        return [None] * len(payloads)

    policy = SendPolicy(
        passing=(PermissionError,), max_attempts=4, first_pause=1, call_size=2
    )
    results = Sender(client, policy).send(make_keyed_payloads(50))
    assert (
        results == [("sent", None)] * 2 + [("unsent", "PermissionError: locked")] * 48
    )
    assert (len(calls), delays) == (5, [1, 2, 4])


def test_raises_when_writer_returns_too_few_results():
    with pytest.raises(ValueError, match="answered 1 of 3"):
        Sender(lambda payloads: [None], NO_BACKOFF_POLICY).send(make_keyed_payloads(3))


def test_outage_fails_delivery_and_reports_partial_progress(spark, output):
    calls = []

    def client(payloads):
        calls.append(payloads)
        if len(calls) > 2:
            raise ConnectionError("no route")
        return [None] * len(payloads)

    policy = SendPolicy(max_attempts=2, first_pause=0, call_size=3, connections=1)
    with pytest.raises(
        OutageError, match="4 unsent after 2 attempts: .*no route"
    ) as exc_info:
        deliver(payload_table(spark, 10), client, output, policy)
    assert values(exc_info.value.receipts, "outcome") == ["sent"] * 6 + ["unsent"] * 4


def test_retries_login_and_reconnects_after_session_expiry():
    events = []
    receiver = make_expiring_receiver(
        events, [TimeoutError(), TimeoutError(), None, ConnectionError()]
    )
    assert send_individually(receiver, 0) == events == []
    assert send_individually(receiver, 3) == [("sent", None)] * 3
    assert events == ["in", "key 0", "key 1", "out", "in", "key 2", "out"]


@pytest.mark.parametrize(
    "login_errors, logout_error",
    [
        ([ValueError("no")], None),
        ([None, ValueError("no")], None),
        ([], TimeoutError("no")),
    ],
)
def test_rejected_login_or_failed_logout_raises_session_error(
    login_errors, logout_error
):
    with pytest.raises(SessionError, match="Error: no"):
        send_individually(make_expiring_receiver([], login_errors, logout_error), 3)


def test_exhausted_login_retries_raise_outage_with_receipts(spark, output):
    receiver = make_expiring_receiver(
        [], [None, None, *[ConnectionError("no route")] * 9]
    )
    policy = SendPolicy(max_attempts=3, first_pause=0, call_size=2, connections=1)
    with pytest.raises(
        OutageError, match="3 unsent after 3 attempts: .*no route"
    ) as exc_info:
        deliver(payload_table(spark, 11), receiver, output, policy)
    assert values(exc_info.value.receipts, "outcome") == ["sent"] * 8 + ["unsent"] * 3


def test_installed_client_renews_session_on_custom_expiry_error(
    spark, tmp_path, output
):
    (tmp_path / "one_call_client.py").write_text(SINGLE_CALL_CLIENT_SOURCE)
    spark.sparkContext.addPyFile(f"{tmp_path}/one_call_client.py")
    client = importlib.import_module("one_call_client").Client()
    policy = SendPolicy(max_attempts=2, first_pause=0, call_size=2, connections=2)
    receipts_df = deliver(payload_table(spark, 20), client, output, policy)
    assert values(receipts_df, "outcome") == ["sent"] * 20


def test_circuit_breaker_trips_only_on_consecutive_failures():
    calls = []

    def client(payloads):
        calls.append(payloads)
        numbers = [json.loads(payload)["n"] for _, payload in payloads]
        if any(n >= 12 or n % 4 < 3 for n in numbers):
            raise PermissionError("read only")
        return [None] * len(payloads)

    results = Sender(client, SendPolicy(max_failures_in_a_row=3)).send(
        make_keyed_payloads(10_000)
    )
    expected = (
        ["failed", "failed", "failed", "sent"] * 3 + ["failed"] * 3 + ["unsent"] * 9985
    )
    assert [outcome for outcome, _ in results] == expected and len(calls) < 40


def test_retry_is_idempotent_across_partitionings_and_preserves_duplicates(
    spark, tmp_path, output
):
    payloads_df = single_column_table(
        spark, "payload string", ['{"n":0}'] * 4 + [f'{{"n":{n}}}' for n in range(300)]
    )
    writer = FolderWriter(f"file:{tmp_path}/sent")
    deliver(payloads_df.limit(200).repartition(4), writer, output)
    initial_files = snapshot_part_files(tmp_path / "sent")
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        receipts_df = deliver(
            payloads_df.repartition(3), writer, output, SendPolicy(connections=3)
        )
    delivered_df = read_delivered(spark, writer.folder, "n int")
    assert values(delivered_df, "n") == [0] * 4 + list(range(300))
    assert values(delivered_df, "delivery_key") == values(
        receipts_df.distinct(), "delivery_key"
    )
    assert (
        initial_files
        and initial_files.items() < snapshot_part_files(tmp_path / "sent").items()
    )


def test_rejected_payload_is_isolated_and_retry_is_idempotent(spark, tmp_path, output):
    payloads = ['{"name":"Éva"}', '{"name":null}', '{\r\n"name":"Bo"}', '{"cut sho']
    payloads_df = single_column_table(spark, "payload string", payloads)
    writer = FolderWriter(f"file:{tmp_path}/sent", required=["name"])
    first_receipts = deliver(payloads_df, writer, output).collect()
    assert_same_rows(deliver(payloads_df, writer, output), first_receipts)
    assert_same_rows(
        (
            (row.delivered, row.outcome, row.refusal and row.refusal[:15])
            for row in first_receipts
        ),
        [
            (True, "sent", None),
            (False, "refused", "missing name"),
            (True, "sent", None),
            (False, "failed", "JSONDecodeError"),
        ],
    )
    files = snapshot_part_files(tmp_path / "sent").values()
    sent = [json.loads(line) for _, content in files for line in content.splitlines()]
    assert sorted(line["record"]["name"] for line in sent) == ["Bo", "Éva"]
    assert {line["key"] for line in sent} == {
        row.delivery_key for row in first_receipts if row.delivered
    }


def test_each_attempt_stages_one_file_visible_only_after_commit(spark, tmp_path):
    writer = FolderWriter(f"{tmp_path}/sent")
    staging = f"file:{tmp_path}/staging"
    payloads = make_keyed_payloads(1000)
    for batch in (payloads[:600], payloads[400:900]):
        with writer.connect(staging) as write:
            Sender(write, SendPolicy(call_size=10)).send(batch)
    with pytest.raises(InterruptedError), writer.connect(staging) as write:
        write(payloads[900:])
        raise InterruptedError
    assert len(list((tmp_path / "staging").iterdir())) == 2
    assert read_delivered(spark, writer.folder, "n int").isEmpty()
    with writer.connect(staging) as straggler_write:
        straggler_write(payloads[:5])
        writer.commit(spark, staging)
    assert values(read_delivered(spark, writer.folder, "n int"), "n") == list(
        range(900)
    )


def test_concurrent_deliveries_deduplicate_by_key(spark, tmp_path, output):
    writer = FolderWriter(f"{tmp_path}/sent")
    run_concurrently(
        spark,
        lambda: deliver(payload_table(spark, 40), writer, f"{output}/1"),
        lambda: deliver(payload_table(spark, 60), writer, f"{output}/2"),
    )
    assert values(read_delivered(spark, writer.folder, "n int"), "n") == list(range(60))


def test_folder_writer_unpickles_without_package_installed():
    script = "import pickle, sys; sys.modules['reqsync'] = None; pickle.load(sys.stdin.buffer)"
    pickled_writer = cloudpickle.dumps(FolderWriter("outbox"))
    subprocess.run([sys.executable, "-c", script], input=pickled_writer, check=True)
