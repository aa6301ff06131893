"""Fiscal calendar calculations, year labels and lifecycle keys."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta


@dataclass(frozen=True)
class FiscalCalendar:
    """A calendar whose fiscal years start on the first of ``start_month`` and are named for their end year."""

    start_month: int

    @property
    def _months_ahead(self) -> int:
        """The offset in months from the start of fiscal year N to the start of calendar year N."""
        return (13 - self.start_month) % 12

    def year_of(self, day: date) -> int:
        return day.year + (day.month - 1 + self._months_ahead) // 12

    def first_day(self, fiscal_year: int) -> date:
        return date(fiscal_year - min(self._months_ahead, 1), self.start_month, 1)

    def last_day(self, fiscal_year: int) -> date:
        return self.first_day(fiscal_year + 1) - timedelta(days=1)

    def year_sql(self, date_expr: str) -> str:
        return f"year(add_months({date_expr}, {self._months_ahead}))"

    def quarter_sql(self, date_expr: str) -> str:
        return f"quarter(add_months({date_expr}, {self._months_ahead}))"

    def month_sql(self, date_expr: str) -> str:
        """Return a SQL expression for the fiscal month number, from 1 to 12."""
        return f"month(add_months({date_expr}, {self._months_ahead}))"

    def first_day_sql(self, fiscal_year: str) -> str:
        return f"add_months(make_date({fiscal_year}, 1, 1), -{self._months_ahead})"


def _year_suffix(fiscal_year: str) -> str:
    return f"concat('-', lpad(string({fiscal_year} % 100), 2, '0'))"


def year_label(fiscal_year: str) -> str:
    """Format a fiscal year as a report label, e.g. 2026 becomes '2025-26'."""
    return f"concat(string({fiscal_year} - 1), {_year_suffix(fiscal_year)})"


def parse_year_label(label: str) -> str:
    """Parse a report label into a fiscal year, e.g. '2025-26' becomes 2026."""
    return f"(int(substring_index({label}, '-', 1)) + 1)"


def lifecycle_key(fiscal_year: str) -> str:
    """Build the join key between a gift and its household's lifecycle row for the same year."""
    return f"concat(coalesce(household_id, ''), {_year_suffix(fiscal_year)})"
