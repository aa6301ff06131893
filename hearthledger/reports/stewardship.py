"""Donor stewardship reports: open pledges, lapsed recurring gifts, renewals and giving level upgrades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthledger.functions.expressions import (
    literal,
    as_money,
    aliased_columns,
    is_in,
    total,
)
from hearthledger.functions.levels import explode_thresholds
from hearthledger.functions.text import ascii_upper, is_mailable_postal
from hearthledger.model.eligibility import (
    HAS_POSITIVE_AMOUNT,
    IS_UNADJUSTED,
    business_unit_filter,
)
from hearthledger.model.history import GIFT_ORDER, daily_totals
from hearthledger.model.people import PARTNER_CODES
from hearthledger.plans.giving_model import GivingModel
from hearthledger.settings import DEFAULTS, Settings
from hearthledger.sources.delimited import export_list
from hearthledger.sources.extracts import Sources

# Service indicators that suppress a renewal letter: do not mail, do not solicit.
DO_NOT_CONTACT_CODES = ("DNM", "DNS")

# A recurring donor who has missed more months than this is classified as stopped.
MAX_LATE_MONTHS = 2

ROLLING_DAYS = 365


def pledge_fulfilment(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match payments to pledges and return each pledge's amount paid, status and fulfilment date.

    Pledges are deduplicated by keeping the latest session. Undated payments count towards the amount paid
    but cannot set the fulfilment date.
    """
    gift_details = Sources(spark, source_dir, settings)["gift_details"].filter(
        f"{business_unit_filter(settings)} AND {IS_UNADJUSTED}"
    )
    pledges = (
        gift_details.filter("gift_type = 'PL'")
        .groupBy("gift_no")
        .agg(
            *aliased_columns(
                latest="max_by(struct(gift_dt AS pledge_dt, gift_amt AS pledged), session_no)"
            )
        )
        .selectExpr("gift_no AS pledge_gift_no", "latest.*", "true AS is_pledged")
    )
    daily_payments = (
        gift_details.filter(f"pledge_gift_no IS NOT NULL AND {HAS_POSITIVE_AMOUNT}")
        .groupBy("pledge_gift_no", "gift_dt")
        .agg(*aliased_columns(payments="count(*)", amount="sum(gift_amt_entry)"))
    )
    running_total_expr = (
        "sum(amount) OVER (PARTITION BY pledge_gift_no ORDER BY gift_dt NULLS LAST)"
    )
    status_expr = "CASE WHEN is_pledged IS NULL THEN 'No Pledge' WHEN paid >= pledged THEN 'Fulfilled' ELSE 'Open' END"
    return (
        pledges.join(
            daily_payments.select(
                "*", *aliased_columns(paid_so_far=running_total_expr)
            ),
            "pledge_gift_no",
            "full",
        )
        .groupBy(*pledges.columns)
        .agg(
            *aliased_columns(
                payments="coalesce(sum(payments), 0)",
                paid=total("amount"),
                fulfilled_dt="min(gift_dt) FILTER (WHERE paid_so_far >= pledged)",
            )
        )
        .select("*", *aliased_columns(pledge_status=status_expr))
        .drop("is_pledged")
    )


def recurring_giving_lapses(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check the gift history of monthly partners and autogivers to identify lapsed donors.

    Only complete months are counted, so the current month is never treated as missed.
    """
    model = GivingModel.open(spark, source_dir, settings)
    months_ago_expr = f"({settings.as_of.year} - year(gift_dt)) * 12 + {settings.as_of.month} - month(gift_dt)"
    in_last_12_months = "months_ago BETWEEN 1 AND 12"
    giving_summary = (
        model.received_gifts.select("*", *aliased_columns(months_ago=months_ago_expr))
        .groupBy("household_id")
        .agg(
            *aliased_columns(
                last_gift_dt="max(gift_dt)",
                month_bits=f"bit_or(shiftleft(1, months_ago)) FILTER (WHERE {in_last_12_months})",
                amount=f"sum(amount) FILTER (WHERE {in_last_12_months})",
                missed_months="greatest(min(months_ago) - 1, 0)",
            )
        )
    )
    status_expr = f"""CASE
        WHEN last_gift_dt IS NULL THEN 'Never Gave'
        WHEN missed_months = 0 THEN 'Current'
        WHEN missed_months <= {MAX_LATE_MONTHS} THEN 'Late'
        ELSE 'Stopped'
    END"""
    recurring_donors = model.attributes(*PARTNER_CODES).filter(
        f"'Yes' IN ({', '.join(PARTNER_CODES)})"
    )
    return recurring_donors.join(giving_summary, "household_id", "left").select(
        *recurring_donors.columns,
        "last_gift_dt",
        *aliased_columns(
            months_given="bit_count(coalesce(month_bits, 0))",
            amount_12m=as_money("amount"),
        ),
        "missed_months",
        *aliased_columns(standing=status_expr),
    )


def renewal_mailing_list(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Export one addressee per household that gave in the last two fiscal years but not in the current one.

    The output is CSV with a header, partitioned by segment, and replaces the previous export.
    Every field is quoted to preserve leading zeros in IDs and postal codes.
    """
    model = GivingModel.open(spark, source_dir, settings)
    last_year = settings.last_complete_fy
    latest_gifts = (
        model.received_gifts.filter(
            f"gift_dt >= {literal(settings.fiscal.first_day(last_year - 1))}"
        )
        .groupBy("household_id")
        .agg(
            *aliased_columns(
                latest=f"max(struct({', '.join(GIFT_ORDER)}, fiscal_year, amount))"
            )
        )
        .filter(f"latest.fiscal_year <= {last_year}")
    )
    addressees = select_addressees(
        model.people, model.sources["crm_person_codes"], settings
    )
    mailing_list = addressees.join(latest_gifts, "household_id").select(
        *addressees.columns,
        *aliased_columns(
            segment=f"if(latest.fiscal_year = {last_year}, 'last_year', 'year_before')",
            last_gift_dt="latest.gift_dt",
            last_amount="latest.amount",
        ),
    )
    return export_list(
        mailing_list, model.warehouse, "renewal_mailing_list", folder_by="segment"
    )


def select_addressees(
    people: DataFrame, person_codes: DataFrame, settings: Settings
) -> DataFrame:
    """Return the living, mailable member with the lowest ID in each contactable household.

    An opt-out by any member, even a deceased one, suppresses the household. To err on the side of suppression,
    codes are matched ignoring ASCII case and surrounding spaces, and stay active through their end date.
    """
    is_active = (
        f"(end_dt IS NULL OR end_dt < start_dt OR end_dt >= {literal(settings.as_of)})"
    )
    is_opt_out = is_in(ascii_upper("trim(code)"), DO_NOT_CONTACT_CODES)
    opt_outs = (
        person_codes.filter(f"code_set = 'SERVICE' AND {is_opt_out} AND {is_active}")
        .select("emplid")
        .distinct()
    )
    is_mailable = f"dt_of_death IS NULL AND {is_mailable_postal('postal')}"
    return (
        people.join(opt_outs.selectExpr("emplid", "true AS objects"), "emplid", "left")
        .groupBy("household_id")
        .agg(
            *aliased_columns(
                addressee=f"min(struct(emplid, postal)) FILTER (WHERE {is_mailable})",
                objections="count(objects)",
            )
        )
        .filter("addressee IS NOT NULL AND objections = 0")
        .select("household_id", "addressee.*")
    )


def rolling_level_crossings(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the dates on which a household's rolling 365-day total reached the mid-level or major threshold.

    Fiscal-year totals miss these crossings when the gifts span a year boundary. Each rolling total is the
    difference of two running totals, so a household's daily totals are processed in a single pass.
    """

    def build_running_total_expr(days_ago: int) -> str:
        frame = f"RANGE BETWEEN UNBOUNDED PRECEDING AND {days_ago} PRECEDING"
        return as_money(
            f"sum(amount) OVER (PARTITION BY household_id ORDER BY day_no {frame})"
        )

    daily_amounts = daily_totals(
        GivingModel.open(spark, source_dir, settings).received_gifts
    )
    rolling_totals = daily_amounts.select(
        "*", *aliased_columns(day_no="unix_date(gift_dt)")
    ).select(
        "household_id",
        "gift_dt",
        *aliased_columns(
            previous_amount=as_money(
                f"{build_running_total_expr(1)} - {build_running_total_expr(ROLLING_DAYS + 1)}"
            ),
            trailing_amount=as_money(
                f"{build_running_total_expr(0)} - {build_running_total_expr(ROLLING_DAYS)}"
            ),
        ),
    )
    return (
        rolling_totals.selectExpr("*", explode_thresholds(settings))
        .filter("previous_amount < threshold AND trailing_amount >= threshold")
        .select(
            "household_id",
            "gift_dt",
            "giving_level",
            "previous_amount",
            "trailing_amount",
            *aliased_columns(
                crossing_no="row_number() OVER (PARTITION BY household_id, giving_level ORDER BY gift_dt)"
            ),
        )
    )
