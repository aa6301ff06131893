"""Builders for small source extracts. All people, addresses and gifts are synthetic test data."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from hearthledger.sources.schemas import SOURCE_SCHEMAS


def source_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with a source's schema. Dates and amounts may be strings; omitted columns are null."""
    schema = to_arrow_schema(SOURCE_SCHEMAS[name])

    def cast_value(column: str, value: object) -> object:
        column_type = schema.field(column).type
        if value is not None and pa.types.is_decimal(column_type):
            return Decimal(str(value))
        return (
            date.fromisoformat(value)
            if isinstance(value, str) and pa.types.is_date(column_type)
            else value
        )

    typed_rows = [
        {column: cast_value(column, value) for column, value in row.items()}
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, schema)


class SourceDataBuilder:
    """Builder for fundraising source tables, with typical defaults that tests can override."""

    def __init__(self) -> None:
        self.rows: dict[str, list[dict]] = {name: [] for name in SOURCE_SCHEMAS}

    def add(self, table: str, **columns: object) -> None:
        self.rows[table].append(columns)

    def person(self, emplid: str, **columns: object) -> None:
        self.add("crm_personal_data", emplid=emplid, **columns)

    def link(
        self,
        emplid: str,
        related_id: str | None,
        relation: str = "SP",
        status: str = "A",
    ) -> None:
        person_ids = {"emplid": emplid, "emplid_related": related_id}
        self.add(
            "crm_relationships",
            **person_ids,
            people_relation=relation,
            eff_status=status,
        )

    def marry(self, person_id: str, spouse_id: str) -> None:
        self.link(person_id, spouse_id)
        self.link(spouse_id, person_id)

    def account(
        self,
        designation: str,
        programme: str | None = "IN",
        account_class: str | None = "1",
    ) -> None:
        self.add(
            "account_master",
            designation=designation,
            av_inst_type=programme,
            av_fasb_type=account_class,
        )

    def gift(
        self,
        donor_id: str | None,
        gift_date: str | None,
        amount: object = 100,
        fund: str | None = "GENERAL",
        **columns: object,
    ) -> dict:
        """Add a posted gift and return its key.

        Pass None for ``donor_id`` to omit the recognition row, or for ``fund`` to omit the designation row.
        """
        sequence_no = len(self.rows["gift_details"]) + 1
        gift_key = {
            "session_no": columns.pop("session_no", f"{sequence_no:05}"),
            "gift_no": columns.pop("gift_no", sequence_no),
        }
        session_defaults = {"av_post_dt": "2025-11-01", "sess_status": "P"}
        session_fields = {
            column: columns.pop(column, value)
            for column, value in session_defaults.items()
        }
        designation_fields = {
            "designation": fund,
            "des_pct_amt": amount,
            "av_inst_type": columns.pop("av_inst_type", "IN"),
        }
        gift_defaults = {
            "gift_amt": amount,
            "gift_amt_entry": amount,
            "adjustment_flg": "N",
        }
        institution_defaults = {"business_unit": "ORG", "institution": "ORG"}
        self.add(
            "gift_details",
            **gift_key,
            gift_dt=gift_date,
            **{**gift_defaults, **institution_defaults, **columns},
        )
        self.add("gift_sessions", session_no=gift_key["session_no"], **session_fields)
        if donor_id is not None:
            self.recognise(gift_key, donor_id)
        if fund is not None:
            self.add(
                "gift_designations",
                **gift_key,
                designation_pct=100,
                **designation_fields,
            )
        if fund == "GENERAL" and not any(
            row["designation"] == fund for row in self.rows["account_master"]
        ):
            self.account(fund)
        return gift_key

    def recognise(self, gift_key: dict, donor_id: str, **columns: object) -> None:
        """Credit a gift in full to a person or, if ``donor_id`` starts with ORG, to an organisation."""
        person_fields = {"emplid": donor_id, "ext_org_id": " ", "sa_id_type": "P"}
        organisation_fields = {"emplid": " ", "ext_org_id": donor_id, "sa_id_type": "O"}
        defaults = {
            **(organisation_fields if donor_id.startswith("ORG") else person_fields),
            "recognition_pct": 100,
        }
        self.add(
            "gift_recognition",
            **gift_key,
            **{**defaults, "recognition_type": "H", **columns},
        )

    def write(self, output_dir: Path) -> str:
        output_dir.mkdir(parents=True, exist_ok=True)
        for name, rows in self.rows.items():
            pq.write_table(source_table(name, rows), output_dir / f"{name}.parquet")
        return str(output_dir)
