"""A working copy of the CRM's contacts, shared by loaders using optimistic concurrency control.

A loader matches names against the current contacts and appends the missing ones only if no other
loader has written since that read. On a conflict it matches again. A conflict means that another
loader committed, and a crashed loader holds no lock, so loaders never block each other.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqsync.functions.text import ColumnLike
from reqsync.operators.contacts import CREATED, match_contacts
from reqsync.sinks.tables import append_rows, get_last_write_number, read_appended
from reqsync.workspace import materialize

CONTACT_COLUMNS = ("contact_id", "full_name", "first_name", "last_name")


@dataclass(frozen=True)
class ContactMatchPlan:
    """Contact `matches` for the names in `rows`, valid while the store is at version `seen`."""

    rows: DataFrame
    name: ColumnLike
    matches: DataFrame
    seen: int


@dataclass(frozen=True)
class ContactStore:
    """An immutable `snapshot` of the contacts, plus the new contacts appended to `path`."""

    snapshot: DataFrame
    path: str

    def created(self) -> DataFrame:
        schema = self.snapshot.select(*CONTACT_COLUMNS).schema
        return read_appended(self.snapshot.sparkSession, self.path, schema)

    def read(self) -> DataFrame:
        return self.snapshot.select(*CONTACT_COLUMNS).union(self.created())

    def get_or_create(self, df: DataFrame, name_col: ColumnLike) -> DataFrame:
        """Create contacts for unmatched names in `df` and return the match for every name.

        Idempotent: repeating the call creates no new contacts.
        """
        return self.settle(self.propose(df, name_col))

    def propose(self, df: DataFrame, name_col: ColumnLike) -> ContactMatchPlan:
        """Match names against the current contacts without modifying the store."""
        read_version = get_last_write_number(self.snapshot.sparkSession, self.path)
        return ContactMatchPlan(
            df,
            name_col,
            materialize(match_contacts(df, self.read(), name_col)),
            read_version,
        )

    def settle(self, plan: ContactMatchPlan) -> DataFrame:
        """Commit the new contacts in `plan`, rematching on conflict, and return the final matches."""
        while True:
            new_contacts = plan.matches.filter(F.col("outcome") == CREATED).select(
                *CONTACT_COLUMNS
            )
            if append_rows(new_contacts, self.path, after=plan.seen):
                return plan.matches
            plan = self.propose(plan.rows, plan.name)
