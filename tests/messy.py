"""Generate a small source dataset in which edge cases are as common as ordinary values.

All data is synthetic, and the invalid values are intentional. Values are sampled from short lists,
so ties, duplicates and boundary dates occur frequently.
"""

from __future__ import annotations

from datetime import date, timedelta
from random import Random

from tests.extracts import SourceDataBuilder

PEOPLE = [f"{number:04}" for number in range(1, 90)] + [
    " ",
    "",
    "-0007",
    " 0008",
    "--",
    "é01",
    "0000000000000012",
]
PEOPLE += ["o'x", 'a"b,\n', "\uffff", "😀", "NA"]
ORGANISATIONS = ["ORG1", "ORG2", "ORG3", "ORG4", "0003"]
BLANK_VALUES = [" ", "", None]
FUNDS = [f"D{number}" for number in range(14)]
PROGRAMMES = ["TW", "RU", "MR", "SH", "IN", "ED", None]
POSTALS = [
    "00501",
    "00501-1234",
    "60610",
    "60611",
    "60612",
    "9999",
    " 60610",
    "1234\n",
    "٠١٢٣٤",
    *BLANK_VALUES,
]
STREETS = [
    "1 Elm Street",
    "1 ELM ST.",
    " 1  elm,\tst\n",
    "1 Elmstreet",
    "Road",
    "2 Ærø Drive",
    "2 ærø dr",
    ".",
]
BOUNDARY_DAYS = [
    "1900-01-01",
    "1995-12-31",
    "1996-01-01",
    "2021-06-30",
    "2021-07-01",
    "2023-02-28",
    "2023-03-01",
    "2024-02-29",
    "2024-06-30",
    "2024-07-01",
    "2024-10-31",
    "2024-11-01",
    "2025-06-30",
    "2025-07-01",
    "2025-10-31",
    "2025-11-15",
    "2025-11-16",
    "2125-01-01",
    None,
]
AMOUNTS = [
    "0.01",
    "25",
    "25",
    "25",
    "50",
    "100",
    "333.33",
    "500",
    "999.99",
    "1000",
    "0",
    "-40",
    None,
]


class _RandomDataGenerator(Random):
    def mostly(self, default: object, *edge_cases: object) -> object:
        return default if self.random() < 0.9 else self.choice(edge_cases)

    def day(self, years_back: int = 11) -> str | None:
        if self.random() < 0.2:
            return self.choice(BOUNDARY_DAYS)
        return (
            date(2025, 11, 15) - timedelta(days=self.randrange(365 * years_back))
        ).isoformat()

    def amount(self) -> str | None:
        return self.choice(["9000", "10000"] if self.random() < 0.015 else AMOUNTS)

    def party(self, person_ids: list[str]) -> dict:
        if self.random() < 0.7:
            return {
                "emplid": self.mostly(self.choice(person_ids), "9999", *BLANK_VALUES),
                "ext_org_id": self.choice(BLANK_VALUES),
            }
        return {
            "emplid": self.choice(BLANK_VALUES),
            "ext_org_id": self.choice(ORGANISATIONS),
        }


def generate_messy_sources(seed: int, num_gifts: int = 900) -> SourceDataBuilder:
    rng = _RandomDataGenerator(seed)
    builder = SourceDataBuilder()
    _add_people(builder, rng)
    _add_lookups(builder, rng)
    _add_gifts(builder, rng, num_gifts)
    for table in builder.rows.keys() - {
        "crm_personal_data",
        "zip_territories",
        "gift_sessions",
        "gift_details",
    }:
        builder.rows[table] += builder.rows[table][::9]
    return builder


def _add_people(builder: SourceDataBuilder, rng: _RandomDataGenerator) -> None:
    for emplid in PEOPLE:
        builder.person(
            emplid,
            address1=rng.choice(STREETS + BLANK_VALUES),
            **{column: rng.choice(POSTALS) for column in ("postal", "postal_other")},
            **{
                column: rng.choice(["S1", "A long state", *BLANK_VALUES])
                for column in ("state", "state_other")
            },
            **{
                column: rng.choice(["XAA", "Ø😀k", "Far away", " "])
                for column in ("country", "country_other")
            },
            birthdate=rng.choice(
                [rng.day(90), rng.day(90), "1980-05-15", "2026-05-15", "1980-05-16"]
            ),
            dt_of_death=rng.choice([None, None, rng.day(7)]),
            sex=rng.choice(["F", "M", "??", None]),
            mar_status=rng.choice(["M", "S", None]),
            source_code=rng.choice(["WEB", "A very long source", *BLANK_VALUES]),
        )
    for person_id, spouse_id in zip(PEOPLE[:40:2], PEOPLE[1:40:2]):
        builder.marry(person_id, spouse_id)
    for _ in range(110):
        builder.add(
            "crm_relationships",
            emplid=rng.mostly(rng.choice(PEOPLE), "9999"),
            emplid_related=rng.mostly(rng.choice(PEOPLE), "9999", *BLANK_VALUES),
            eff_status=rng.choice(["A", "A", "A", "I", "a", None]),
            people_relation=rng.choice(["SP", "WI", "LP", "FR", "sp", None]),
            status_dt=rng.day(3),
        )
    builder.link("0077", "0077")
    codes = {
        "TYPE": ["A", "b", "É", "", None],
        "SERVICE": ["DNM", " dns ", "DNſ", *"KLMNOP"],
        "INVOLVEMENT": ["AGD", "MPP", "mpp"],
    }
    for code_set in rng.choices(list(codes), k=400):
        builder.add(
            "crm_person_codes",
            emplid=rng.mostly(rng.choice(PEOPLE), "9999", "0001"),
            code_set=code_set,
            code=rng.choice(codes[code_set]),
            past_flg=rng.choice(["Y", "N", " ", None]),
            category=rng.choice(["STEW", "EVT", None]),
            start_dt=rng.day(),
            end_dt=rng.choice([None, rng.day()]),
        )
    for _ in range(90):
        builder.add(
            "crm_staff_assignments",
            **rng.party(PEOPLE[::2]),
            staff_id=rng.choice(["R1", "R1", "R2", "R3", "r0", None]),
            purpose_cd=rng.choice(["GEN", "MAJ", "MGP", "MID", "PG", "MAJ ", None]),
            start_dt=rng.mostly(rng.day(), None),
            end_dt=rng.choice([None, None, rng.day(5)]),
        )


def _add_lookups(builder: SourceDataBuilder, rng: _RandomDataGenerator) -> None:
    territories = {
        "00501": "07",
        "60610": "3",
        "60611": "TBD",
        "60612": "4\n",
        " ": "1",
        "9999": "3",
    }
    for postal, territory in territories.items():
        builder.add("zip_territories", zip=postal, territory_code=territory)
    for _ in range(10):
        builder.add(
            "org_addresses",
            ext_org_id=rng.choice([*ORGANISATIONS, " ", "0060"]),
            postal=rng.choice(POSTALS),
        )
    for fund in FUNDS[:12] + FUNDS[:4]:
        builder.account(
            fund, rng.choice(PROGRAMMES), rng.choice(["1", "1", "2", "3", "4", None])
        )
    for session in range(58):
        status = rng.mostly("P", "O", None)
        builder.add(
            "gift_sessions",
            session_no=f"{session:03}",
            av_post_dt=rng.day(2),
            sess_status=status,
        )


def _add_gifts(
    builder: SourceDataBuilder, rng: _RandomDataGenerator, num_gifts: int
) -> None:
    keys = sorted(
        {
            (f"{rng.randrange(60):03}", rng.choice([1, 40_000]) * rng.randrange(99))
            for _ in range(num_gifts)
        }
    )
    for session_no, gift_no in [*keys, ("001", -(2**63)), ("001", 2**63 - 1)]:
        key = {"session_no": session_no, "gift_no": gift_no}
        amount = rng.amount()
        if rng.random() < 0.98:
            builder.add(
                "gift_details",
                **key,
                gift_dt=rng.day(),
                gift_amt=amount,
                gift_amt_entry=rng.mostly("25", "0", "-40", "1000", None),
                adjustment_flg=rng.mostly("N", "N", "Y", "n", None),
                business_unit=rng.mostly("ORG", "ORG", "ORG ", None),
                institution=rng.mostly("ORG", "ORG", "org", None),
                gift_type=rng.choice(["G", "G", "G", "PL", None]),
                pledge_gift_no=rng.choice([None, rng.randrange(90, 110)]),
                tender_type=rng.choice(["CHK", "CC", " ", None]),
            )
        for _ in range(rng.mostly(rng.randint(1, 2), 0, 6)):
            party = rng.party(rng.choice([PEOPLE, PEOPLE, PEOPLE[:6]]))
            builder.add(
                "gift_recognition",
                **key,
                **party,
                sa_id_type=rng.mostly(
                    "O" if party["ext_org_id"] in ORGANISATIONS else "P",
                    "PP",
                    "",
                    "p",
                    None,
                ),
                recognition_pct=rng.choice([100, 100, 50, None]),
                recognition_type=rng.choice(["H", "S", None]),
            )
        for _ in range(rng.mostly(rng.choice([1, 1, 2]), 0, 4)):
            builder.add(
                "gift_designations",
                **key,
                designation=rng.mostly(rng.choice(FUNDS), *BLANK_VALUES),
                intv_cd=rng.choice(["I1", "I2", "i2", "I3", *BLANK_VALUES]),
                motivation_cd=rng.choice(["M1", "M2", " ", None]),
                av_inst_type=rng.choice(PROGRAMMES),
                designation_pct=rng.mostly(100, 50, None),
                des_pct_amt=rng.mostly(amount, rng.amount()),
            )
        for _ in range(rng.choice([0, 1, 1, 1, 3])):
            builder.add(
                "tx_data",
                **key,
                gift_source=rng.choice(
                    ["MAIL", "WEB", "AUTO", "web", "Unknown", "TÉL", *BLANK_VALUES]
                ),
                station_group=rng.choice(["G1", "G2", *BLANK_VALUES]),
                primary_station=rng.choice(["S1", *BLANK_VALUES]),
            )
