"""Reports on fundraising programme outcomes: portfolio assignment and recurring giving."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthledger.functions.expressions import (
    literal,
    as_money,
    aliased_columns,
    is_in,
    safe_divide,
    sort_key,
    total,
)
from hearthledger.model.people import PARTNER_CODES
from hearthledger.operators.joins import skew_safe_join
from hearthledger.operators.running import add_range_buckets, add_running_totals
from hearthledger.plans.giving_model import GivingModel
from hearthledger.settings import DEFAULTS, Settings
from hearthledger.sources.scratch import stage

_PEER_MATCH_KEYS = ["assigned_fy", "prior_amount"]


def assignment_effect(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the change in giving after a household's first portfolio assignment with that of matched peers.

    The change is measured from the year before the first assignment to the year after, which must be complete.
    Peers are all never-assigned households with the nearest amount in that baseline year.
    """
    model = GivingModel.open(spark, source_dir, settings)
    first_staff = f"min_by(staff_id, struct(start_dt, {sort_key('staff_id')}))"
    first_fy = settings.fiscal.year_sql("min(struct(start_dt)).start_dt")
    first_assignments = model.assignment_periods.groupBy("household_id").agg(
        *aliased_columns(staff_id=first_staff, first_fy=first_fy, assigned="true")
    )
    two_years_ahead_window = "PARTITION BY household_id ORDER BY fiscal_year RANGE BETWEEN 2 FOLLOWING AND 2 FOLLOWING"
    changes = stage(
        model.received_gifts.groupBy("household_id", "fiscal_year")
        .agg(*aliased_columns(prior_amount=total("amount")))
        .select(
            "*",
            *aliased_columns(
                later_amount=as_money(
                    f"max(prior_amount) OVER ({two_years_ahead_window})"
                )
            ),
        )
        .select("*", *aliased_columns(assigned_fy="fiscal_year + 1"))
        .join(first_assignments, "household_id", "left")
        .filter(
            f"assigned_fy < {settings.last_complete_fy} AND (assigned IS NULL OR assigned_fy = first_fy)"
        )
    )
    assigned_with_peers = skew_safe_join(
        changes.filter("assigned"), _aggregate_nearest_peers(changes), _PEER_MATCH_KEYS
    )
    comparison = assigned_with_peers.select(
        *["household_id", "staff_id", "assigned_fy", "prior_amount", "later_amount"],
        *aliased_columns(
            peers="coalesce(peers, 0)", peer_change=safe_divide("change", "peers")
        ),
    )
    return comparison.select(
        "*",
        *aliased_columns(effect="double(later_amount - prior_amount) - peer_change"),
    )


def _aggregate_nearest_peers(changes: DataFrame) -> DataFrame:
    """Count the nearest ``peers`` and sum their ``change``, per year and baseline amount of assigned households.

    Distinct peer amounts are ranked, so the neighbours on either side of an amount can be joined by rank.
    """
    is_peer = "assigned IS NULL"
    peer_measures = aliased_columns(
        peers=f"count_if({is_peer})",
        change=total("later_amount - prior_amount", is_peer),
    )
    amounts = changes.groupBy(*_PEER_MATCH_KEYS).agg(
        *peer_measures, *aliased_columns(asked="any(assigned)")
    )
    bucketed = add_range_buckets(amounts, _PEER_MATCH_KEYS)
    rank_counter = {"place": "int(peers > 0)"}
    ranked = add_running_totals(
        bucketed, ["assigned_fy"], ["prior_amount"], "_range", rank_counter
    )

    neighbour_ranks = ranked.filter("asked").selectExpr(
        *_PEER_MATCH_KEYS, "explode(array(place, place + 1)) AS place"
    )
    peer_amounts = ranked.filter("peers > 0").withColumnRenamed(
        "prior_amount", "theirs"
    )
    distance = "abs(prior_amount - theirs)"
    is_nearest = f"{distance} = min({distance}) OVER (PARTITION BY {', '.join(_PEER_MATCH_KEYS)})"
    nearest = (
        neighbour_ranks.join(peer_amounts, ["assigned_fy", "place"])
        .select("*", *aliased_columns(nearest=is_nearest))
        .filter("nearest")
    )
    return nearest.groupBy(*_PEER_MATCH_KEYS).agg(
        *aliased_columns(peers="sum(peers)", change="sum(change)")
    )


def partner_enrolment_flow(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report monthly household enrolments, departures and member giving for each recurring programme.

    A household is enrolled in a month if any member is enrolled on its last day. The report runs from
    the month of ``settings.levels_since`` through the last complete month.
    """
    model = GivingModel.open(spark, source_dir, settings)
    start_month = settings.levels_since.replace(day=1)
    month_count = (
        12 * (settings.as_of.year - start_month.year)
        + settings.as_of.month
        - start_month.month
    )

    def month_index_sql(date_expr: str) -> str:
        return f"12 * (year({date_expr}) - {start_month.year}) + month({date_expr}) - {start_month.month}"

    # Clamp earlier start dates to month -1 so existing members are not counted as new in the first month.
    bounds = aliased_columns(
        joins=f"greatest({month_index_sql('start_dt')}, -1)",
        leaves=f"least({month_index_sql('end_dt + 1')}, {month_count})",
    )
    codes = model.sources["crm_person_codes"].filter("code_set = 'INVOLVEMENT'")
    person_periods = codes.filter(is_in("code", PARTNER_CODES.values())).select(
        "emplid", "code", *bounds
    )
    members = model.people.filter("household_id IS NOT NULL").select(
        "emplid", "household_id"
    )
    household_periods = stage(
        _merge_assignment_periods(
            skew_safe_join(
                person_periods.filter("joins < leaves"), members, "emplid", "inner"
            )
        )
    )

    grouped_gifts = model.received_gifts.groupBy(
        "household_id", *aliased_columns(month=month_index_sql("gift_dt"))
    )
    monthly_giving = grouped_gifts.agg(*aliased_columns(amount="sum(amount)")).join(
        household_periods, "household_id"
    )
    enrolled_giving = monthly_giving.filter("joins <= month AND month < leaves").select(
        "code", "month", "amount"
    )
    month_spine = spark.range(month_count, numPartitions=1).selectExpr(
        f"explode(array({', '.join(map(literal, PARTNER_CODES.values()))})) AS code",
        "int(id) AS month",
    )
    events = (
        household_periods.selectExpr(
            "code", "stack(2, joins, 1, leaves, -1) AS (month, step)"
        )
        .unionByName(enrolled_giving, allowMissingColumns=True)
        .unionByName(month_spine, allowMissingColumns=True)
    )
    count_exprs = {
        "joined": "count_if(step > 0)",
        "departed": "count_if(step < 0)",
        "givers": "count(amount)",
    }
    monthly_totals = events.groupBy("code", "month").agg(
        *aliased_columns(**count_exprs, amount=total("amount"))
    )
    enrolled_count = "sum(joined - departed) OVER (PARTITION BY code ORDER BY month)"
    monthly_enrolment = monthly_totals.select(
        "*",
        *aliased_columns(
            enrolled=enrolled_count,
            month_start=f"add_months({literal(start_month)}, month)",
        ),
    )
    return monthly_enrolment.filter(f"month BETWEEN 0 AND {month_count - 1}").select(
        "code", "month_start", "enrolled", *count_exprs, "amount"
    )


def _merge_assignment_periods(periods: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent enrolment periods per household and programme code.

    Each window partition has at most one row per month.
    """
    enrolment_window = "PARTITION BY household_id, code ORDER BY joins"
    max_prior_end = f"max(leaves) OVER ({enrolment_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        periods.groupBy("household_id", "code", "joins")
        .agg(*aliased_columns(leaves="max(leaves)"))
        .select("*", *aliased_columns(after_gap=f"joins > {max_prior_end}"))
        .select(
            "*",
            *aliased_columns(spell=f"count_if(after_gap) OVER ({enrolment_window})"),
        )
        .groupBy("household_id", "code", "spell")
        .agg(*aliased_columns(joins="min(joins)", leaves="max(leaves)"))
    )
