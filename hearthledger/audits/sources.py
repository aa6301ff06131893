"""Validate sources before the nightly build to catch errors that would duplicate, drop or misattribute gifts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from hearthledger.functions.expressions import literal, aliased_columns
from hearthledger.functions.text import blank_to_null
from hearthledger.operators.joins import skew_safe_join
from hearthledger.settings import DEFAULTS, Settings
from hearthledger.sources.extracts import Sources
from hearthledger.sources.schemas import GIFT_KEY, SOURCE_SCHEMAS
from hearthledger.sources.warehouse import Warehouse

FAILURE_TABLE = "source_failures"

_SOURCE_TABLES = (
    "gift_details",
    "gift_sessions",
    "gift_recognition",
    "gift_designations",
    "account_master",
    "tx_data",
    "crm_personal_data",
)


class _TableChecks(NamedTuple):
    """A table's rows with helper flag columns, and the failure condition for each check."""

    table: str
    rows: DataFrame
    checks: Mapping[str, str]

    def failures(self) -> DataFrame:
        failure_exprs = ", ".join(
            f"if({condition}, '{name}', NULL)"
            for name, condition in self.checks.items()
        )
        return self.rows.filter(
            " OR ".join(f"({condition})" for condition in self.checks.values())
        ).selectExpr(
            f"explode(array_compact(array({failure_exprs}))) AS check_name",
            f"'{self.table}' AS source_table",
            f"to_json(struct({', '.join(SOURCE_SCHEMAS[self.table].names)})) AS source_row",
        )

    def sizes(self, sources: Sources) -> DataFrame:
        check_names = ", ".join(map(literal, self.checks))
        row_count_df = sources[self.table].selectExpr("count(*) AS rows_checked")
        return row_count_df.selectExpr(
            f"explode(array({check_names})) AS check_name", "rows_checked"
        )


def source_validation(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the rows that fail each of eleven source checks, and store those rows for follow-up.

    Fails fast if a source has a missing column or an incorrect data type.
    """
    sources = Sources(spark, source_dir, settings)
    sources.check(_SOURCE_TABLES)
    table_checks = _build_table_checks(sources, settings)
    failures_df = reduce(
        DataFrame.unionByName, [checks.failures() for checks in table_checks]
    )
    stored_failures_df = (
        Warehouse(spark, settings.warehouse_dir)
        .table(FAILURE_TABLE)
        .replace(failures_df)
        .read()
    )
    row_counts_df = reduce(
        DataFrame.unionByName, [checks.sizes(sources) for checks in table_checks]
    )
    failure_counts_df = stored_failures_df.groupBy("check_name").agg(
        *aliased_columns(failed="count(*)")
    )
    return row_counts_df.join(failure_counts_df, "check_name", "left").selectExpr(
        "check_name", "rows_checked", "coalesce(failed, 0) AS rows_failed"
    )


def _flag_matching_keys(df: DataFrame, flag_col: str, keys_df: DataFrame) -> DataFrame:
    """Add a flag that is true for rows matching the distinct keys in ``keys_df`` and null otherwise.

    Gift, session and person keys are never broadcast. They compress so well that Spark, which estimates
    size from the files, would otherwise collect millions of them on the driver.
    """
    flags_df = keys_df.selectExpr("*", f"true AS {flag_col}")
    return skew_safe_join(
        df,
        flags_df if keys_df.columns == ["designation"] else flags_df.hint("merge"),
        keys_df.columns,
    )


def _build_table_checks(sources: Sources, settings: Settings) -> list[_TableChecks]:
    def get_distinct_keys(table: str, key_cols: Sequence[str]) -> DataFrame:
        return sources[table].select(*key_cols).distinct()

    def flag_duplicates(table: str, key_cols: Sequence[str]) -> DataFrame:
        duplicate_keys_df = (
            sources[table]
            .groupBy(*key_cols)
            .agg(*aliased_columns(copies="count(*)"))
            .filter("copies > 1")
            .drop("copies")
        )
        return _flag_matching_keys(sources[table], "repeated", duplicate_keys_df)

    gift_keys_df = get_distinct_keys("gift_details", GIFT_KEY)

    gifts_df = _flag_matching_keys(
        sources["gift_details"],
        "has_credit",
        get_distinct_keys("gift_recognition", GIFT_KEY),
    )
    gifts_df = _flag_matching_keys(
        gifts_df, "has_line", get_distinct_keys("gift_designations", GIFT_KEY)
    )
    gifts_df = _flag_matching_keys(
        gifts_df, "has_session", get_distinct_keys("gift_sessions", ["session_no"])
    )
    gift_checks = {
        "gift_without_session": "has_session IS NULL",
        "gift_without_credit": "has_credit IS NULL",
        "gift_without_line": "has_line IS NULL",
        "gift_date_missing": "gift_dt IS NULL",
        "gift_date_future": f"gift_dt > {literal(settings.as_of)}",
    }

    credits_df = _flag_matching_keys(
        sources["gift_recognition"], "has_gift", gift_keys_df
    )
    # Many rows have no person id and pass regardless of the match, so join them on gift number to avoid skew.
    credits_df = credits_df.select(
        "*",
        *aliased_columns(
            person=f"coalesce({blank_to_null('emplid')}, string(gift_no))"
        ),
    )
    credits_df = _flag_matching_keys(
        credits_df,
        "has_person",
        get_distinct_keys("crm_personal_data", ["emplid"]).toDF("person"),
    )
    credit_checks = {
        "credit_without_gift": "has_gift IS NULL",
        "credit_unknown_person": f"has_person IS NULL AND {blank_to_null('emplid')} IS NOT NULL",
    }

    lines_df = _flag_matching_keys(
        sources["gift_designations"], "has_gift", gift_keys_df
    )
    lines_df = _flag_matching_keys(
        lines_df, "has_account", get_distinct_keys("account_master", ["designation"])
    )
    line_checks = {
        "line_without_gift": "has_gift IS NULL",
        "line_without_account": "has_account IS NULL OR designation IS NULL",
    }

    return [
        _TableChecks("gift_details", gifts_df, gift_checks),
        _TableChecks("gift_recognition", credits_df, credit_checks),
        _TableChecks("gift_designations", lines_df, line_checks),
        _TableChecks(
            "account_master",
            flag_duplicates("account_master", ["designation"]),
            {"repeated_account": "repeated"},
        ),
        _TableChecks(
            "tx_data", flag_duplicates("tx_data", GIFT_KEY), {"repeated_tx": "repeated"}
        ),
    ]
