"""Validate person records, household keys, code lists and assignments against hand-computed results."""

from dataclasses import replace

import pytest
from hearthledger.plans.views import household_members, person_code_lists
from tests.compare import assert_matches_definition, collect_by_key


def test_household_keys(spark, office, tmp_path):
    for emplid in "ABCDEFGHI":
        office.person(emplid)
    office.marry("B", "A")
    office.link("C", "D")
    office.link("E", "E")
    office.link("F", " ")
    office.link("G", "Z")
    office.link("G", "A")
    office.link("H", "I", status="I")
    office.link("I", "H", relation="FR")

    assert collect_by_key(
        household_members(spark, office.write(tmp_path)), "emplid", "household_id"
    ) == {
        "A": "A-B",
        "B": "A-B",
        "C": "C-D",
        "D": "D",
        "E": "E-E",
        "F": "F",
        "G": "A-G",
        "H": "H",
        "I": "I",
    }


def test_long_code_lists_are_truncated_at_code_boundary(spark, office, tmp_path):
    cases = {
        "exactly full": ("SERVICE", ["ABC"] * 999 + ["ABCD"]),
        "one byte over": ("SERVICE", ["ABC"] * 999 + ["ABCDE"]),
        "full then more": ("SERVICE", ["A" * 4000, "B"]),
        "two-byte letters": ("SERVICE", ["É"] * 1500),
        "all different": ("SERVICE", [f"{i:05}" for i in range(60_000)]),
        "empty codes": ("SERVICE", [""] * 4002),
        "many types": ("TYPE", ["B", "A"] * 800),
        "many long types": ("TYPE", [f"{i:09}" for i in range(1200)]),
    }
    for emplid, (code_set, codes) in cases.items():
        office.person(emplid)
        for code in codes:
            office.add(
                "crm_person_codes",
                emplid=emplid,
                code_set=code_set,
                code=code,
                past_flg="Y",
            )
    source_dir = office.write(tmp_path)

    result_df = person_code_lists(spark, source_dir)
    services = collect_by_key(result_df, "emplid", "service_indicators")
    types = collect_by_key(result_df, "emplid", "constituent_types")
    assert services["exactly full"] == "ABC," * 999 + "ABCD"
    assert services["one byte over"] == "ABC," * 993 + "...(7)"
    assert services["full then more"] == ",...(2)"
    assert services["two-byte letters"] == "É," * 1324 + "...(176)"
    assert services["all different"].endswith(",00660,00661,...(59338)")
    assert types["many types"] == ",".join(["A"] * 800 + ["B"] * 199)
    assert types["many long types"].endswith(",000000396,...(602)")
    assert_matches_definition(result_df, "person_code_lists", source_dir)
