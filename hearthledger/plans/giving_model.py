"""Lazily evaluated DataFrames for the derived tables of a single run."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property, wraps

from pyspark.sql import DataFrame, SparkSession

from hearthledger.functions.expressions import literal
from hearthledger.functions.text import is_populated
from hearthledger.model import (
    anchors,
    assignments,
    code_lists,
    credit,
    eligibility,
    gift_fact,
    history,
    households,
    lifecycle,
    people,
)
from hearthledger.operators.joins import skew_safe_join
from hearthledger.settings import DEFAULTS, Settings
from hearthledger.sources.extracts import Sources
from hearthledger.sources.warehouse import Warehouse

PERSON_TABLE = "person_summary"
ASSIGNMENT_TABLE = "household_assignments"
INFO_TABLE = "household_info"
LIFECYCLE_TABLE = "lifecycle_status"
GIFT_TABLE = "gift_household_lifecycle"
TABLES = (PERSON_TABLE, ASSIGNMENT_TABLE, INFO_TABLE, LIFECYCLE_TABLE, GIFT_TABLE)

# Intermediate table written by the nightly refresh. Most reports can read it instead of the gift sources.
COUNTED_GIFT_TABLE = "counted_gifts_with_source"

Derivation = Callable[["GivingModel"], DataFrame]


class StaleTableError(ValueError):
    """Raised when a stored table's as-of date or rules do not match the current job's."""


def _use_stored_table(table_name: str) -> Callable[[Derivation], Derivation]:
    """Return a decorator that reads the warehouse table instead of recomputing it when ``has_stored`` is true."""

    def decorator(derive: Derivation) -> Derivation:
        @wraps(derive)
        def wrapper(model: GivingModel) -> DataFrame:
            return (
                model.warehouse.table(table_name).read()
                if model.has_stored(table_name)
                else derive(model)
            )

        return wrapper

    return decorator


class GivingModel:
    """Tables shared by jobs, exposed as properties whose query plans are built on first access.

    A job loads only the sources required by the properties it accesses. When ``read_stored`` is set, a
    property is read from the warehouse if its table exists and is listed in ``readable``. The table must
    have been built with the same settings, although ``any_date`` allows a different as-of date.
    """

    def __init__(
        self,
        sources: Sources,
        settings: Settings = DEFAULTS,
        readable: Sequence[str] | None = None,
        any_date: bool = False,
    ):
        self.spark = sources.spark
        self.sources = sources
        self.settings = settings
        if readable is None:
            readable = (*TABLES, COUNTED_GIFT_TABLE)
        self.readable = readable if settings.read_stored else ()
        self._binding_rules = {
            name: value
            for name, value in settings.rules.items()
            if name != "as_of" or not any_date
        }

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        source_dir: str,
        settings: Settings = DEFAULTS,
        readable: Sequence[str] | None = None,
    ) -> GivingModel:
        return cls(Sources(spark, source_dir, settings), settings, readable)

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.settings.warehouse_dir, self.settings.rules)

    def has_stored(self, table_name: str) -> bool:
        """Return whether to read the table from the warehouse. Raise ``StaleTableError`` on a settings mismatch."""
        version = (
            self.warehouse.table(table_name).current()
            if table_name in self.readable
            else None
        )
        if version is None:
            return False
        stored_rules = version.rules or {}
        for name, value in self._binding_rules.items():
            if stored_rules.get(name) != value:
                raise StaleTableError(
                    f"{table_name} was stored with {name} {stored_rules.get(name)}, not {value}"
                )
        return True

    # People and households

    @cached_property
    @_use_stored_table(PERSON_TABLE)
    def people(self) -> DataFrame:
        return people.build_person_info(
            self.sources["crm_personal_data"],
            self.sources["crm_relationships"],
            self.settings,
        )

    @cached_property
    def located_people(self) -> DataFrame:
        if "territory" in self.people.columns:
            return self.people
        return people.with_territory(self.people, self.sources["zip_territories"])

    @cached_property
    def code_lists(self) -> DataFrame:
        return code_lists.build_code_lists(self.sources["crm_person_codes"])

    @cached_property
    @_use_stored_table(PERSON_TABLE)
    def person_summary(self) -> DataFrame:
        return people.summarise_people(self.located_people, self.code_lists)

    def attributes(self, *names: str) -> DataFrame:
        """Aggregate the named member attributes to one row per household of known people."""
        members = self.located_people if "territory" in names else self.people
        if not people.PARTNER_CODES.keys().isdisjoint(names):
            members = people.with_partner_codes(
                members, self.sources["crm_person_codes"]
            )
        return people.roll_up_households(members, names, self.settings)

    # Staff assignments

    @cached_property
    def assignment_periods(self) -> DataFrame:
        return assignments.assignment_periods(
            self.sources["crm_staff_assignments"], self.people, self.settings
        )

    @cached_property
    @_use_stored_table(ASSIGNMENT_TABLE)
    def household_assignments(self) -> DataFrame:
        return assignments.get_active_assignments(
            self.assignment_periods, self.settings
        )

    @cached_property
    def holdings(self) -> DataFrame:
        """Active assignments with a populated ``household_id``. ``staff_id`` may be null."""
        return self.household_assignments.filter(is_populated("household_id")).select(
            "household_id", "staff_id"
        )

    # Gifts

    def credited(self, gifts: DataFrame, by_person: bool = False) -> DataFrame:
        """Add donor and household columns to gifts, dropping gifts with no recognised donor.

        The household join does not preserve partitioning by gift, so apply other gift-level joins first.
        ``by_person`` uses a sort-merge join instead of broadcasting people, which co-locates each person's gifts.
        """
        gifts_with_donor = credit.with_donor(gifts, self.sources["gift_recognition"])
        members = self.people.hint("merge") if by_person else self.people
        return credit.with_household(gifts_with_donor, members, spread_by="gift_no")

    @cached_property
    def cash_gifts(self) -> DataFrame:
        return eligibility.cash_gifts(self.sources["gift_details"], self.settings)

    @cached_property
    def line_totals(self) -> DataFrame:
        return eligibility.line_totals(
            self.sources["gift_designations"],
            self.sources["account_master"],
            self.settings,
        )

    @cached_property
    @_use_stored_table(COUNTED_GIFT_TABLE)
    def counted_gifts(self) -> DataFrame:
        """One row per eligible gift across all dates, with its household and line totals."""
        gifts = eligibility.with_line_totals(self.cash_gifts, self.line_totals)
        return self.credited(gifts).select(*eligibility.COUNTED_GIFT_COLUMNS)

    @cached_property
    @_use_stored_table(COUNTED_GIFT_TABLE)
    def counted_gifts_with_source(self) -> DataFrame:
        """Counted gifts with a ``gift_source`` column.

        When the person summary is stored, rows are clustered by person to improve compression and
        partial aggregation before a shuffle.
        """
        gifts = eligibility.with_line_totals(self.cash_gifts, self.line_totals)
        sourced = history.with_source(gifts, self.sources["tx_data"])
        if self.has_stored(PERSON_TABLE):
            credited = eligibility.unpack_amounts(
                self.credited(eligibility.pack_amounts(sourced), by_person=True)
            )
        else:
            credited = self.credited(sourced)
        return credited.select(*eligibility.COUNTED_GIFT_COLUMNS, "gift_source")

    @cached_property
    def received_gifts(self) -> DataFrame:
        """Counted gifts from known households, dated on or before the as-of date."""
        return history.received_gifts(self.counted_gifts, self.settings)

    @cached_property
    def sourced_gifts(self) -> DataFrame:
        """Received gifts with a ``gift_source`` column."""
        return history.received_gifts(self.counted_gifts_with_source, self.settings)

    @cached_property
    def sequenced_gifts(self) -> DataFrame:
        """Sourced gifts with their sequence number within each household. Triggers a Spark job."""
        return history.with_gift_sequence(
            self.sourced_gifts, stored=self.has_stored(COUNTED_GIFT_TABLE)
        )

    @cached_property
    def first_gifts(self) -> DataFrame:
        return history.first_gifts(self.counted_gifts)

    # Gift lines

    def _account_lines(self, designations: DataFrame) -> DataFrame:
        return eligibility.account_lines(
            designations, self.sources["account_master"], self.settings
        )

    @cached_property
    def eligible_lines(self) -> DataFrame:
        """Line items of counted gifts. A gift with no lines gets one row with null line columns."""
        lines = self._account_lines(self.sources["gift_designations"])
        lines = eligibility.with_empty_lines(lines, self.cash_gifts, self.line_totals)
        return credit.join_rows_to_gifts(lines, self.credited(self.cash_gifts))

    @cached_property
    def household_lines(self) -> DataFrame:
        """Eligible lines for known households, excluding gifts with no lines."""
        household_gifts = self.credited(self.cash_gifts).filter(
            is_populated("household_id")
        )
        return credit.join_rows_to_gifts(
            self._account_lines(self.sources["gift_designations"]), household_gifts
        )

    # Donor households

    @cached_property
    def giving(self) -> DataFrame:
        return households.summarise_giving(self.counted_gifts, self.settings)

    @cached_property
    def known_givers(self) -> DataFrame:
        """Rows of ``giving`` with a populated ``household_id``."""
        return self.giving.filter(is_populated("household_id"))

    @cached_property
    @_use_stored_table(INFO_TABLE)
    def giver_classes(self) -> DataFrame:
        """``constituent_type`` and ``giving_level`` per donor household, from the warehouse when available."""
        return self.giving

    @cached_property
    @_use_stored_table(INFO_TABLE)
    def household_info(self) -> DataFrame:
        attributes = self.attributes(*people.PARTNER_CODES, "postal", "source_code")
        has_stored_gifts = self.has_stored(COUNTED_GIFT_TABLE)
        donors = (
            households.classify_givers(self.counted_gifts, self.settings)
            if has_stored_gifts
            else self.giving
        )
        return households.build_household_info(
            donors, attributes, self.sources["org_addresses"]
        )

    # Lifecycle

    @cached_property
    def anchor(self) -> anchors.Anchor:
        """Reporting dates derived from the latest posted gift. Computed eagerly with a small Spark job."""
        return anchors.find_anchor(
            self.sources.original("gift_details"),
            self.sources["gift_sessions"],
            self.settings,
        )

    @property
    def reported_years(self) -> range:
        return self.anchor.latest_years(self.settings.reported_years)

    @cached_property
    def giving_history(self) -> DataFrame:
        return lifecycle.giving_history(self.counted_gifts, self.settings)

    def classified(self, histories: DataFrame, years: range) -> DataFrame:
        """Assign a lifecycle status per household and year. ``histories`` must include ``history_years``."""
        return lifecycle.classify_lifecycle(
            histories, self.attributes("last_death_fy"), years
        )

    @cached_property
    @_use_stored_table(LIFECYCLE_TABLE)
    def lifecycle_status(self) -> DataFrame:
        classified = self.classified(self.giving_history, self.reported_years)
        return classified.select("household_id", *lifecycle.STATUS_COLUMNS)

    # Gift fact table

    @cached_property
    def _gifts_in_window(self) -> DataFrame:
        return self.cash_gifts.filter(f"gift_dt >= {literal(self.anchor.window_start)}")

    @cached_property
    def _window_sessions(self) -> gift_fact.WindowSessions:
        return gift_fact.WindowSessions(
            self._gifts_in_window,
            self.sources["gift_sessions"],
            self.anchor.window_start,
        )

    @cached_property
    def _reported_gifts(self) -> DataFrame:
        """Counted gifts in the reporting window, pruned to the columns needed by household-level steps.

        ``_fact_rows`` adds the remaining columns.
        """
        recent_gifts = self.counted_gifts.filter(
            f"gift_dt >= {literal(self.anchor.window_start)}"
        )
        return recent_gifts.select(*gift_fact.CREDIT_COLUMNS)

    def _fact_rows(self, credits: DataFrame, columns: Sequence[str]) -> DataFrame:
        details = self._gifts_in_window.drop("gift_dt", "fiscal_year")
        sessions = self.sources["gift_sessions"]
        if self.sources.bucketed:
            # The session lookup may shuffle, so apply it to credits to preserve the bucketing of details.
            prefilter = self._window_sessions.narrow_in_place
            credits = gift_fact.filter_posted_gifts(credits, sessions)
        else:
            prefilter = self._window_sessions.narrow
            details = gift_fact.filter_posted_gifts(details, sessions)
        gifts = gift_fact.with_channels(
            credit.join_on_gift(details, credits), prefilter(self.sources["tx_data"])
        )
        return gift_fact.build_fact_rows(
            gifts,
            self._account_lines(prefilter(self.sources["gift_designations"])),
            columns,
        )

    @cached_property
    @_use_stored_table(GIFT_TABLE)
    def reported_lines(self) -> DataFrame:
        """The gift fact table without computing the first-gift flag, which requires a full history scan."""
        return self._fact_rows(self._reported_gifts, gift_fact.LINE_COLUMNS)

    @cached_property
    @_use_stored_table(GIFT_TABLE)
    def gift_household_lifecycle(self) -> DataFrame:
        recent_first_gifts = self.first_gifts.filter(
            f"first_gift_dt >= {literal(self.anchor.window_start)}"
        )
        flagged_gifts = gift_fact.with_first_gift_flag(
            self._reported_gifts, recent_first_gifts, self.settings
        )
        return self._fact_rows(flagged_gifts, gift_fact.FACT_COLUMNS)

    @cached_property
    def classified_lines(self) -> DataFrame:
        """The gift fact table with the ``lifecycle_status`` matching each line's ``lifecycle_id``, if any.

        Unless both tables are stored, a single aggregation per household computes the first gift and the status.
        """
        if self.has_stored(GIFT_TABLE) and self.has_stored(LIFECYCLE_TABLE):
            statuses = self.lifecycle_status.select("lifecycle_id", "lifecycle_status")
            return skew_safe_join(
                self.gift_household_lifecycle, statuses, "lifecycle_id"
            )
        gifts = gift_fact.with_donor_status(
            self._reported_gifts, self.counted_gifts, self.reported_years, self.settings
        )
        return self._fact_rows(gifts, [*gift_fact.FACT_COLUMNS, "lifecycle_status"])
