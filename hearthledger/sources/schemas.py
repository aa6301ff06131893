"""Declared schemas for the twelve source tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
DAY = DateType()
NUMBER = LongType()
AMOUNT = DecimalType(18, 2)
PERCENT = DecimalType(5, 2)

# Composite key of a gift. The numeric column comes first because it is faster to compare when sorting.
GIFT_KEY = ["gift_no", "session_no"]


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SOURCE_SCHEMAS = {
    # One row per person, with a primary and a secondary address.
    "crm_personal_data": _build_schema(
        emplid=TEXT,
        address1=TEXT,
        state=TEXT,
        state_other=TEXT,
        postal=TEXT,
        postal_other=TEXT,
        country=TEXT,
        country_other=TEXT,
        birthdate=DAY,
        dt_of_death=DAY,
        sex=TEXT,
        mar_status=TEXT,
        source_code=TEXT,
    ),
    # One row per directed relationship between two people; status is A (active) or I (inactive).
    "crm_relationships": _build_schema(
        emplid=TEXT,
        emplid_related=TEXT,
        eff_status=TEXT,
        people_relation=TEXT,
        status_dt=DAY,
    ),
    # One row per constituent type, service indicator or involvement assigned to a person.
    "crm_person_codes": _build_schema(
        emplid=TEXT,
        code_set=TEXT,
        code=TEXT,
        past_flg=TEXT,
        category=TEXT,
        start_dt=DAY,
        end_dt=DAY,
    ),
    # One row per period in which a representative is assigned to a person or an organisation.
    "crm_staff_assignments": _build_schema(
        emplid=TEXT,
        ext_org_id=TEXT,
        staff_id=TEXT,
        purpose_cd=TEXT,
        start_dt=DAY,
        end_dt=DAY,
    ),
    # One row per organisation address.
    "org_addresses": _build_schema(ext_org_id=TEXT, postal=TEXT),
    # One row per five-digit postal code.
    "zip_territories": _build_schema(zip=TEXT, territory_code=TEXT),
    # Maps a designation to its account class and programme. Designations may be duplicated.
    "account_master": _build_schema(
        designation=TEXT, av_fasb_type=TEXT, av_inst_type=TEXT
    ),
    # One row per gift entry batch; session numbers increase with entry time.
    "gift_sessions": _build_schema(session_no=TEXT, av_post_dt=DAY, sess_status=TEXT),
    # One row per gift, with its face amount and entered amount.
    "gift_details": _build_schema(
        session_no=TEXT,
        gift_no=NUMBER,
        gift_dt=DAY,
        gift_amt=AMOUNT,
        gift_amt_entry=AMOUNT,
        adjustment_flg=TEXT,
        business_unit=TEXT,
        institution=TEXT,
        gift_type=TEXT,
        pledge_gift_no=NUMBER,
        tender_type=TEXT,
    ),
    # One row per party recognised for a gift.
    "gift_recognition": _build_schema(
        session_no=TEXT,
        gift_no=NUMBER,
        emplid=TEXT,
        ext_org_id=TEXT,
        sa_id_type=TEXT,
        recognition_pct=PERCENT,
        recognition_type=TEXT,
    ),
    # One row per gift line: the share of a gift allocated to one fund, with its initiative and appeal.
    "gift_designations": _build_schema(
        session_no=TEXT,
        gift_no=NUMBER,
        designation=TEXT,
        intv_cd=TEXT,
        motivation_cd=TEXT,
        av_inst_type=TEXT,
        designation_pct=PERCENT,
        des_pct_amt=AMOUNT,
    ),
    # The channel feed, usually one row per gift.
    "tx_data": _build_schema(
        session_no=TEXT,
        gift_no=NUMBER,
        gift_source=TEXT,
        station_group=TEXT,
        primary_station=TEXT,
    ),
}
