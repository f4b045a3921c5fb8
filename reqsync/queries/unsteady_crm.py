"""A fake CRM client that injects failures to test a load's error handling."""

import json
from collections.abc import Sequence
from dataclasses import dataclass, field

from reqsync.sinks.folder_writer import FolderWriter
from reqsync.task_files import register_module_by_value


@dataclass(frozen=True)
class FlakyCrm(FolderWriter):
    """Writes all jobs in a batch to a folder, or raises without identifying the failing job.

    Raises `ConnectionError` on every call if `is_down` is set, and otherwise the first time it sees
    each job whose `req_number` ends in 00. Raises `ValueError` if any job name contains a newline.
    """

    is_down: bool = False
    _seen: set[str] = field(default_factory=set, init=False, repr=False)

    def judge(self, payloads: Sequence[tuple[str, str]]) -> list[str | None]:
        if self.is_down:
            raise ConnectionError("the CRM cannot be reached")
        jobs = {key: json.loads(payload) for key, payload in payloads}
        flaky_keys = {
            key for key, job in jobs.items() if str(job["req_number"]).endswith("00")
        }
        if not flaky_keys <= self._seen:
            self._seen.update(flaky_keys)
            raise ConnectionError("the connection was reset")
        if any("\n" in job["job_name"] for job in jobs.values()):
            raise ValueError("a job name holds a line feed")
        return [None] * len(payloads)


register_module_by_value(__name__)
