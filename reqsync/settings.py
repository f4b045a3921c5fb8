"""Company-specific configuration: constants, name lists, exclusions and limits."""

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path

LOOK_BACK_DAYS = 100
MAX_BATCH_ROWS = 500
PAY_LIMITS = (60_000, 300_000)

# Default file name substring that identifies each feed's export.
EXPORT_NAMES = {"a": "Requisit", "b": "Output", "c": "REC - "}


@dataclass(frozen=True)
class FileNamePatterns:
    """File name substrings, any of which identifies a role. An empty `export` uses the default."""

    export: Sequence[str] = ()
    ledger: Sequence[str] = ("report1",)


@dataclass(frozen=True)
class BatchDefaults:
    """Default values for review batch fields that the feed does not supply."""

    company: str | None = None
    customer_agreement: str | None = None
    account_manager: str | None = None
    record_type: str | None = None
    coach: str | None = None
    regional_area: str | None = None
    state_area: str | None = None
    project: str | None = None


@dataclass(frozen=True)
class CrmAccount:
    """The CRM IDs under which a client's jobs are loaded.

    `record_type_id` and `coach_id` are defaults for feeds that supply neither. For feeds that
    supply a record type, `record_type_ids` maps it to its CRM ID.
    """

    account_id: str
    agreement_id: str
    account_manager_id: str
    record_type_id: str | None = None
    coach_id: int | None = None
    record_type_ids: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Site:
    """A business unit with its own pay bands. `name` is both its project and its grade suffix."""

    business_unit: str
    name: str
    regional_area: str | None = None
    grade_aliases: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class FeedSettings:
    """Settings common to all feeds. A feed without `crm` is published but never loaded."""

    stamps: BatchDefaults = BatchDefaults()
    file_names: FileNamePatterns = FileNamePatterns()
    crm: CrmAccount | None = None
    owner_aliases: Mapping[str, str] = field(default_factory=dict)
    row_cap: int | None = None


@dataclass(frozen=True)
class FeedASettings(FeedSettings):
    excluded_keys: Sequence[int] = ()
    pay_limits: Sequence[float] = PAY_LIMITS


@dataclass(frozen=True)
class FeedBSettings(FeedSettings):
    """`roster_overrides` applies to the current job and `denied_recruiters` to the retired one."""

    sites: Sequence[Site] = ()
    look_back_days: int = LOOK_BACK_DAYS
    blanked_owners: Sequence[str] = ()
    roster_overrides: Sequence[str] = ()
    denied_recruiters: Sequence[str] = ()


@dataclass(frozen=True)
class FeedCSettings(FeedSettings):
    recruiters: Sequence[str] = ()
    excluded_keys: Sequence[str] = ()
    non_exempt_classes: Sequence[str] = ()
    manager_group: Sequence[str] = ()
    manager_group_lead: str | None = None


SETTINGS_TYPES = {
    "a": FeedASettings,
    "b": FeedBSettings,
    "b0": FeedBSettings,
    "c": FeedCSettings,
}


def read_settings(path: str | Path) -> dict[str, FeedSettings]:
    return parse_settings(Path(path).read_text("utf-8"))


def parse_settings(text: str) -> dict[str, FeedSettings]:
    """Parse TOML with one table per feed job. Unknown job or setting names raise an error."""
    tables = tomllib.loads(text)
    if unknown_jobs := sorted(tables.keys() - SETTINGS_TYPES.keys()):
        raise ValueError(
            f"unknown feed jobs {unknown_jobs}; expected {list(SETTINGS_TYPES)}"
        )
    return {
        job: SETTINGS_TYPES[job](**_build_nested_settings(values))
        for job, values in tables.items()
    }


def _build_nested_settings(values: dict) -> dict:
    builders = {
        "stamps": lambda table: BatchDefaults(**table),
        "file_names": lambda table: FileNamePatterns(**table),
        "crm": lambda table: CrmAccount(**table),
        "sites": lambda tables: tuple(Site(**table) for table in tables),
    }
    return values | {
        name: build(values[name]) for name, build in builders.items() if name in values
    }
