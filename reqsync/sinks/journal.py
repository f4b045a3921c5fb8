"""Track the completed steps of each run so that a restarted job can resume."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

from reqsync.workspace import exists, list_names, touch


@dataclass(frozen=True)
class Journal:
    """One empty marker file per completed step and run. Run IDs are dates or time-sortable names."""

    spark: SparkSession
    folder: str

    def mark(self, step: str, run_id: date | str) -> None:
        touch(self.spark, f"{self.folder}/{step}/{run_id}")

    def is_done(self, step: str, run_id: date | str) -> bool:
        return exists(self.spark, f"{self.folder}/{step}/{run_id}")

    def last_run(self, step: str) -> str | None:
        return max(list_names(self.spark, f"{self.folder}/{step}"), default=None)
