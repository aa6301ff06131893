"""Tests for detecting ties between gift recognition rows."""

from hearthledger import Sources
from hearthledger.model.credit import find_tied_claims
from tests.compare import collect_sorted_rows


def test_tied_claims_include_only_top_ranked_ties(spark, office, tmp_path):
    office.gift("ORG1", "2025-09-01")
    untied_gift = office.gift("A", "2025-09-01")
    tied_gift = office.gift("A", "2025-09-01")
    for donor in "BC":
        office.recognise(untied_gift, donor, recognition_pct=50)
    for donor in ("B", "ORG1"):
        office.recognise(tied_gift, donor)
    tied_claims = find_tied_claims(
        Sources(spark, office.write(tmp_path))["gift_recognition"]
    )
    assert collect_sorted_rows(tied_claims.select("gift_no", "emplid")) == [
        (3, "A"),
        (3, "B"),
    ]
