"""Tests for the command-line interface."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from hearthledger.cli import main
from hearthledger.jobs import all_jobs
from hearthledger.sources.schemas import SOURCE_SCHEMAS


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == all_jobs().keys()
    assert all(description.endswith(".") for description in descriptions.values())


@pytest.mark.usefixtures("spark")
def test_run_applies_date_rules_and_job_parameters(office, tmp_path):
    office.gift("A", "2020-10-05")
    (tmp_path / "rules.toml").write_text(
        'fiscal_start_month = 10\nspouse_relations = ["SP"]'
    )
    main(
        [
            *(
                "run",
                "reporting_anchors",
                "--sources",
                office.write(tmp_path),
                "--as-of",
                "2020-10-06",
            ),
            *(
                "--rules",
                str(tmp_path / "rules.toml"),
                "--set",
                "since=2020-10-06",
                "--output",
                str(tmp_path / "out"),
            ),
        ]
    )
    rows = [tuple(row.values()) for row in pq.read_table(tmp_path / "out").to_pylist()]
    assert rows == [(date(2020, 10, 6), date(2020, 10, 5), 2021, date(2015, 10, 1))]


@pytest.mark.usefixtures("spark")
def test_load_gifts_reports_quarantined_records(tmp_path, capsys):
    header = ",".join(SOURCE_SCHEMAS["gift_details"].names)
    # Synthetic record with an intentionally unparseable date.
    (tmp_path / "gifts.csv").write_text(
        f"{header}\n01,1,0000-00-00,1.00,1.00,N,ORG,ORG,G,,CC\n"
    )
    main(["load-gifts", str(tmp_path / "gifts.csv"), "--warehouse", str(tmp_path)])
    assert "|quarantined|gift_dt|1|" in capsys.readouterr().out.replace(" ", "")
