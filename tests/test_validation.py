"""Tests for source validation on highly compressed tables, whose file size understates their in-memory size."""

import re

from hearthledger.audits.sources import source_validation
from tests.compare import assert_matches_definition


def test_only_fund_codes_are_broadcast(spark, messy_dir, written_plans):
    assert_matches_definition(
        source_validation(spark, messy_dir), "source_validation", messy_dir
    )
    broadcast_joins = re.findall(r"BroadcastHashJoin .*", "\n".join(written_plans))
    assert broadcast_joins and not [
        join for join in broadcast_joins if re.search("gift_no|session_no|emplid", join)
    ]
