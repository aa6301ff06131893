"""Run configuration: as-of date, storage locations and business rules."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, fields
from datetime import date

from hearthledger.functions.fiscal import FiscalCalendar

_STORAGE_FIELDS = ("warehouse_dir", "read_stored", "source_tables", "catalog_prefix")


@dataclass(frozen=True)
class Settings:
    """Parameters for a run. Jobs never read the system clock, so the same settings give the same results."""

    # Extract date. Gifts dated later are treated as future-dated.
    as_of: date = date(2025, 11, 15)

    # Root directory for stored tables. If unset, each job gets a new scratch directory.
    warehouse_dir: str | None = None
    # Read the nightly tables from the warehouse, where present, instead of recomputing them.
    read_stored: bool = False
    # Sources to read by table name instead of from the source directory, such as {"tx_data": "src.tx_data"}.
    # Names are resolved against the session catalog first, then the warehouse's stored tables.
    source_tables: Mapping[str, str] = field(default_factory=dict, hash=False)
    # Prefix for warehouse table names in SQL. A prefix with a schema, such as "dw.", registers persistent
    # views in that schema; otherwise the views are temporary. None disables view registration.
    catalog_prefix: str | None = ""

    # Reporting period. The gift table retains its oldest year for a grace period after a new year starts.
    fiscal_start_month: int = 7
    reported_years: int = 5
    window_grace_days: int = 19

    # Filters that determine which gifts belong to this office.
    business_unit: str = "ORG"
    institution: str = "ORG"
    excluded_account_class: str = "4"

    # Programme codes for accounts and gift lines. All other codes map to the institute.
    publication_programmes: tuple[str, ...] = ("TW",)
    radio_programmes: tuple[str, ...] = ("MR", "RU", "SH")
    underwriting_programme: str = "RU"

    # Giving levels: thresholds for a fiscal-year total, and the earliest gift date included.
    mid_level_amount: int = 1_000
    major_amount: int = 10_000
    levels_since: date = date(1996, 1, 1)

    # Relationship codes that form a household: spouse, widowed spouse, life partner.
    spouse_relations: tuple[str, ...] = ("SP", "WI", "LP")

    # Purpose codes that assign a household to a portfolio, highest priority first.
    assignment_purposes: tuple[str, ...] = ("GEN", "MAJ", "MGP", "MID", "PG")
    # Treat an assigned person who is missing from the person table as a single-person household.
    assign_unknown_people: bool = False

    # Match on session as well as date and gift number when flagging first gifts.
    first_gift_matches_session: bool = False

    def __post_init__(self) -> None:
        if not 1 <= self.fiscal_start_month <= 12:
            raise ValueError("fiscal_start_month must lie between 1 and 12")
        if self.reported_years < 1:
            raise ValueError("reported_years must be at least 1")
        if not 0 < self.mid_level_amount < self.major_amount:
            raise ValueError("mid_level_amount must be positive and below major_amount")
        if self.read_stored and self.warehouse_dir is None:
            raise ValueError("read_stored needs a warehouse_dir")

    @property
    def rules(self) -> dict[str, str]:
        """The settings that affect table contents, excluding storage settings."""
        return {
            setting.name: str(getattr(self, setting.name))
            for setting in fields(self)
            if setting.name not in _STORAGE_FIELDS
        }

    @property
    def fiscal(self) -> FiscalCalendar:
        return FiscalCalendar(self.fiscal_start_month)

    @property
    def current_fy(self) -> int:
        """The fiscal year containing the as-of date."""
        return self.fiscal.year_of(self.as_of)

    @property
    def last_complete_fy(self) -> int:
        return self.current_fy - 1

    @property
    def first_reported_fy(self) -> int:
        return self.current_fy - self.reported_years + 1


DEFAULTS = Settings()
